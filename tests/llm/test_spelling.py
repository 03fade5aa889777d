"""Spelling groups against all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from llm_rows import odd_documents

from lendscope.llm.spelling import LONGEST_PLAIN, group_spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def check(docs, found):
    texts = [r.text for r in docs.select("text").collect()]
    lowered = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "") for t in texts]
    counts = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [x for x in counts if abs(len(x) - len(w)) < 2 and one_edit(w, x)] for w in counts}
    forms = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    forms = {w: x for w, x in forms.items() if counts[x] >= 10 * counts[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    want = sorted((w, n, len(near[w]), forms.get(w) or "", counts.get(forms.get(w)) or 0, root(w)) for w, n in counts.items())
    assert sorted((*r[:3], r.form or "", r.form_n or 0, r.root) for r in found.collect()) == want
    return want


def test_invented_words_with_misspellings(spark):
    rng = random.Random(3)
    texts = []
    for base in ["aabbaabb", "lendingé", "mortgage", "ABCABCABC", "zzzzzzzz", "x" * (LONGEST_PLAIN - 1) + "yz", "ab" * 200]:
        variants = [base]
        for _ in range(12):
            i, letter = rng.randrange(len(base)), rng.choice("abxzéÉ")
            variants += [base[:i] + base[i + 1:], base[:i] + letter + base[i:], base[:i] + letter + base[i + 1:]]
        texts += [" ".join(f"{v}, {v}" for v in variants), " ".join([base] * 30), " ".join([variants[1]] * 400)]
    docs = spark.createDataFrame([(t, 1, "n") for t in texts], "text string, n int, word string")
    want = check(docs, group_spellings(docs))
    assert any(form and root != form for _, _, _, form, _, root in want)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    check(docs, group_spellings(docs))
    assert group_spellings(docs.limit(0)).count() == 0
    assert group_spellings(docs.where("text IS NULL")).count() == 0


def test_a_very_long_word(spark):
    # Invented: a word of 140,000 letters in two documents, one letter apart in two others.
    word = "letters" * 20_000
    docs = spark.createDataFrame([(word,), (word,), (word[1:],), (word[1:],)], "text string")
    assert sorted((len(r.word), r.n, r.n_near) for r in group_spellings(docs).collect()) == [
        (len(word) - 1, 2, 1), (len(word), 2, 1)]
