"""Find licence texts in documents by a positional index of rare words.

Each word of a template, at its place in a document, says where the template would
start. The starts that all words of a phrase agree on, found by intersecting their
shifted postings, rarest word first, are the places of the phrase. A longer grant
counts if its mandatory key phrases and enough of its rarest words stand near their
places, so small edits do not hide it. The work grows with a document's length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.common import stored

#: Phrases that name a licence, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further phrases and labels.
MORE_PHRASES = {
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2": "mpl-2",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
}
#: The openings of licence grants, their labels and their mandatory key phrases.
GRANTS = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction":
        ("mit", ("permission is hereby granted free of charge", "without restriction")),
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": ("bsd", ("redistribution and use in source and binary forms",)),
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": ("isc", ("permission to use copy modify", "with or without fee")),
}
#: All that is not part of a word.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rare words looked up for each grant, how many must agree, and how far words may have moved.
RARE_WORDS, AGREEING, SHIFT = 6, 3, 8


def postings(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, found): where each document has words of the templates,
    as an array of (at, word) in order. Only A-Z are lower-cased."""
    vocabulary = sorted({w for t in [*PHRASES, *MORE_PHRASES, *GRANTS] for w in t.split()})
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), BETWEEN_WORDS), "")
    found = F.transform("words", lambda w, i: F.when(
        F.lower(w).isin(vocabulary), F.struct(i.alias("at"), F.translate(w, UPPER, LOWER).alias("word"))))
    return docs.select("doc_id", words.alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.filter(found, lambda x: x.isNotNull()).alias("found"))


def starts(word: str, offset: int) -> Column:
    """Where a template starts, if each place of the word is ``offset`` words behind it."""
    return F.transform(F.filter("found", lambda x: x["word"] == word), lambda x: x["at"] - offset)


def places(phrase: str, rarity: dict[str, int]) -> Column:
    """The starts of all places where the phrase's words stand consecutively."""
    words = phrase.split()
    first, *others = sorted(range(len(words)), key=lambda k: (rarity.get(words[k], 0), k))
    agreed = starts(words[first], first)
    # Without a place of the rarest word, the others are not looked up.
    return F.when(F.exists("found", lambda x: x["word"] == words[first]), reduce(
        F.array_intersect, [starts(words[k], k) for k in others], agreed)).otherwise(F.array().cast("array<int>"))


def around(at: Column) -> Column:
    """All numbers up to ``SHIFT`` away from those of the array."""
    return F.flatten(F.transform(at, lambda p: F.sequence(p - SHIFT, p + SHIFT)))


def grant_support(grant: str, keys: list[str], rarity: dict[str, int]) -> Column:
    """The largest share of the grant's rare words that stand near their places around a
    start at which all key phrases stand; 0 without one. ``keys`` names the columns with
    the places of the key phrases, in the order of GRANTS."""
    words = grant.split()
    first_places = {w: words.index(w) for w in words}
    rare = sorted(first_places, key=lambda w: (rarity.get(w, 0), first_places[w]))[:RARE_WORDS]
    offsets = [len(grant[:grant.index(key)].split()) for key in GRANTS[grant][1]]
    whole = F.transform(keys[0], lambda p: p - offsets[0])
    for key, offset in zip(keys[1:], offsets[1:]):
        whole = F.array_intersect(whole, around(F.transform(key, lambda p: p - offset)))
    agreeing = F.array_sort(F.concat(*[F.array_intersect(whole, around(starts(w, first_places[w]))) for w in rare]))
    # The longest run of one start in the sorted array: how many words agree on it.
    none = F.struct(F.lit(None).cast("int").alias("start"), F.lit(0).alias("run"), F.lit(0).alias("longest"))

    def count(seen: Column, start: Column) -> Column:
        run = F.when(seen["start"] == start, seen["run"] + 1).otherwise(1)
        return F.struct(start.alias("start"), run.alias("run"), F.greatest(seen["longest"], run).alias("longest"))

    longest = F.aggregate(agreeing, none, count, lambda seen: seen["longest"])
    return F.when(F.size(keys[0]) > 0, F.when(longest >= AGREEING, longest / len(rare))).otherwise(0.0)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, places, base_labels, labels, score), one row per input row.

    ``places`` are the starts, in words, of all PHRASES found and ``base_labels``
    their labels; ``labels`` has those of the other templates too. ``score`` is 1
    for a phrase and otherwise the share of a grant's rare words that was found.
    Null and empty texts have no words and no labels. Other columns are not read.
    """
    index = stored(postings(docs), "licence-postings")
    counted = index.select(F.explode(F.array_distinct(F.transform("found", lambda x: x["word"]))).alias("word"))
    rarity = {r["word"]: r["count"] for r in counted.groupBy("word").count().collect()}
    phrases = PHRASES | MORE_PHRASES
    keys = {f"g{k}k{i}": key for k, (_, own) in enumerate(GRANTS.values()) for i, key in enumerate(own)}
    found = index.select("*", *[places(p, rarity).alias(f"p{k}") for k, p in enumerate(phrases)],
                         *[places(key, rarity).alias(name) for name, key in keys.items()])
    found = found.select("doc_id", "n_words", *[f"p{k}" for k in range(len(phrases))], *[
        F.coalesce(grant_support(g, [name for name in keys if name.startswith(f"g{k}k")], rarity), F.lit(0.0)).alias(f"g{k}")
        for k, g in enumerate(GRANTS)])
    own = [F.when(F.size(f"p{k}") > 0, F.lit(label)) for k, label in enumerate(phrases.values())]
    granted = [F.when(F.col(f"g{k}") > 0, F.lit(label)) for k, (label, _) in enumerate(GRANTS.values())]
    labels = lambda some: F.array_sort(F.array_distinct(F.array_compact(F.array(*some))))
    return found.select(
        "doc_id", "n_words", F.array_sort(F.concat(*[F.col(f"p{k}") for k in range(len(PHRASES))])).alias("places"),
        labels(own[:len(PHRASES)]).alias("base_labels"), labels(own + granted).alias("labels"),
        F.when(F.coalesce(*own).isNotNull(), 1.0).otherwise(
            F.greatest(*[F.col(f"g{k}") for k in range(len(GRANTS))])).alias("score"))
