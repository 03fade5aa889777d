"""Spelling variants: rare words that differ by one letter from a much commoner one.

A permuterm index holds every rotation of a word with an end mark. Turned so that an
edited letter comes last, two words that differ in that letter share all before it, and
a word without the letter is exactly that shared part. Once all rotations are sorted,
the words one edit apart therefore lie side by side, in groups no larger than the
alphabet, and one scan finds each word's neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.common import stored, utf8_values

WORD = re.compile("[A-Za-zÀ-ÿ]+")
END = "$"
#: Rotations of more letters are kept as digests of their two halves, so that the
#: index grows with a long word's length and not with its square.
LONGEST_PLAIN = 64
#: Different words, and rotations, that a task gathers before it passes them on.
AT_ONCE = 200_000


def count_words(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """(word, n): the words of all texts, ASCII letters in lower case, and how often they occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> pa.RecordBatch:
            kept = {w: n for w, n in seen.items() if len(w) >= least_letters}
            return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

        seen: Counter[str] = Counter()
        for batch in batches:
            for text in utf8_values(batch.column(0)):
                seen.update(WORD.findall((text or b"").lower().decode(errors="replace")))
                if len(seen) > AT_ONCE:
                    yield told()
                    seen.clear()
        yield told()

    partial = docs.select("text").mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def halves(word: str) -> tuple[list[str], list[str]]:
    """Digests of what lies before and after each cut of the word, ends included."""
    def running(letters: str) -> list[str]:
        digest, found = blake2b(digest_size=12), []
        for letter in ["", *letters]:
            digest.update(letter.encode("utf-32-le"))
            found.append(digest.hexdigest())
        return found

    return running(word), running(word[::-1])[::-1]


def rotations(word: str) -> Iterator[tuple[str, int]]:
    """(key, kind): all rotations of the word (kind 0), and all without their last
    letter. Of equal letters in a row, leaving out any gives the same word: kind 1
    marks the last of them, 2 the others."""
    n = len(word)
    before, after = halves(word) if n > LONGEST_PLAIN else ([], [])
    for cut in range(n + 1):
        yield (after[cut] + END + before[cut] if n > LONGEST_PLAIN else word[cut:] + END + word[:cut]), 0
    for cut in range(n):
        key = after[cut + 1] + END + before[cut] if n - 1 > LONGEST_PLAIN else word[cut + 1:] + END + word[:cut]
        yield key, 2 if word[cut + 1:cut + 2] == word[cut] else 1


def neighbours(words: DataFrame) -> DataFrame:
    """(id, n_near, best) for words (id, word) that have a word one edit away: how
    many, and the smallest id among them."""
    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array(ids, pa.int64()), pa.array(kinds, pa.int8())], ["key", "id", "kind"])

        keys, ids, kinds = [], [], []
        for batch in batches:
            for i, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for key, kind in rotations(word):
                    keys.append(key)
                    ids.append(i)
                    kinds.append(kind)
                if len(keys) > AT_ONCE:
                    yield told()
                    keys, ids, kinds = [], [], []
        yield told()

    index = words.select("id", "word").mapInArrow(turned, "key string, id long, kind byte")
    group = Window.partitionBy("key").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scanned = index.select(
        "id", "kind", F.count(F.lit(1)).over(group).alias("size"), F.count_if(F.col("kind") == 0).over(group).alias("shorter"),
        F.count_if(F.col("kind") == 1).over(group).alias("longer"), F.first("id").over(group).alias("first"),
        F.nth_value("id", 2).over(group).alias("second")).where("size > 1")
    # Words that differ in the turned letter meet here only; one letter more or less counts once per row of equal letters.
    near = F.when(F.col("kind") == 0, F.col("longer")).otherwise(
        F.col("size") - F.col("shorter") - 1 + F.when(F.col("kind") == 1, F.col("shorter")).otherwise(0))
    return scanned.select("id", near.alias("near"), F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(
        F.col("first")).alias("other")).groupBy("id").agg(F.sum("near").alias("n_near"), F.min("other").alias("best"))


def follow(forms: DataFrame) -> DataFrame:
    """(id, root) for links (id, form) without circles: where each chain ends. Every
    pass doubles the length of the links."""
    current = stored(forms.select("id", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = current.select(F.col("id").alias("_id"), F.col("root").alias("_root"))
        longer = current.join(onward, F.col("root") == F.col("_id"), "left")
        if longer.where("_id IS NOT NULL").isEmpty():
            return current
        current = stored(longer.select("id", F.coalesce("_root", "root").alias("root")), "spelling-roots")


def group_spellings(docs: DataFrame, least_letters: int = 7, least_count: int = 2, least_ratio: int = 10) -> DataFrame:
    """The words of all texts with their usual spelling: (word, n, n_near, form, form_n, root).

    Words are runs of letters (A-Z in lower case) of ``least_letters`` or more that
    occur ``least_count`` times or more. ``n_near`` counts the words one inserted,
    removed or replaced letter away. ``form`` is the commonest of them, the smallest
    on a tie, if it occurs ``least_ratio`` times as often as the word; ``root`` is
    where such steps end, the word itself if there is none. Null and empty texts have
    no words; repeated rows count each time; columns other than ``text`` are not read.
    """
    counted = stored(count_words(docs, least_letters, least_count), "spelling-words")
    # Ids follow the order in which forms are preferred, so the smallest id is the best.
    words = stored(counted.orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()), "spelling-ids")
    near = words.join(neighbours(words), "id", "left")
    best = words.select(F.col("id").alias("best"), F.col("word").alias("best_word"), F.col("n").alias("best_n"))
    usual = F.col("best_n") >= least_ratio * F.col("n")
    told = stored(near.join(best, "best", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best")).alias("form_id"),
        F.when(usual, F.col("best_word")).alias("form"), F.when(usual, F.col("best_n")).alias("form_n")), "spelling-forms")
    roots = follow(told.where("form_id IS NOT NULL").select("id", F.col("form_id").alias("form")))
    ends = roots.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root")
    return told.join(ends.select("id", "root_word"), "id", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root_word", "word").alias("root"))
