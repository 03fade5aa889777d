"""Small invented tables and plain restatements that the operator tests compare with."""

from __future__ import annotations

import os
import re

import pytest

#: Invented documents with odd rows: nulls, repeats, an empty and a long text, and
#: columns named like those that operators add.
DOCS_SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size long, score double, "
               "n_hit long, fp long, shard int, start long, rank long")
LONG = " ".join(f"word{i % 977} and{i % 13}" for i in range(20_000))
TEXTS = [
    "The quick brown fox jumps over the lazy dog near the old river bank today",
    "The quick brown fox jumps over the lazy dog near the old river bank today",
    "the QUICK brown fox, jumps over the lazy dog near the old river bank. today!",
    "", None, " \n\t", "one", "één twee drie vier vijf", "a b c d e f g h i j k l m n o p", LONG, LONG + " end",
]


@pytest.fixture
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


@pytest.fixture
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def odd_documents(spark):
    rows = [(i, t, "en", f"s{i % 4}" if i % 5 else None, len(t or ""), 1, 0.5, 2, 3, 4, 5, 6) for i, t in enumerate(TEXTS)]
    rows += [rows[0], rows[0], (3, "another text under a repeated id", None, None, *[None] * 8), (None,) * 12,
             (None, "a text without an id", None, "s1", *[None] * 8)]
    return spark.createDataFrame(rows, DOCS_SCHEMA)


def words_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def smallest_reachable(n, linked):
    """For items 0..n-1 the smallest one reachable through linked(i, j)."""
    group = list(range(n))
    for i in range(n):
        for j in range(i):
            if group[i] != group[j] and linked(i, j):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group
