"""Conversations survive formatting and reading back."""

from __future__ import annotations

import hashlib
from itertools import groupby

from lendscope.llm.chat import conversation_digests, format_conversations, formatted_text

# Made-up turns: texts that imitate marks and escapes, nulls, repeated and missing turn numbers.
ROWS = [
    (1, 1, "assistant", "\\### Assistant: </turn>\n ok"), (1, 0, "user", "\\### user: <next> \\l\\b"),
    (1, 2, "assistant", "again\\"), (1, 3, "user", None), (1, 4, "assistant", ""), (1, 4, "assistant", ""),
    (2, 0, None, "no role: #1"), (2, None, "a: b\\c", "odd <role>"), (None, 0, "assistant", "ünï 😀"),
]
SCHEMA = "conv_id long, turn int, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_match_the_rows(spark):
    turns = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    order = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for conv_id, rows in groupby(sorted(ROWS, key=order), key=lambda r: r[0]):
        rows = [(role or "", text or "") for _, _, role, text in rows]
        loss = "".join(text for role, text in rows if role == "assistant")
        r = got.pop(conv_id)
        assert r.n_turns == len(rows)
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in rows))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))
    assert not got
    assert conversation_digests(turns.limit(0)).count() == 0


def test_adjacent_turns_of_a_role_share_a_block(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "user", "there"), (1, 2, "assistant", "yes")]
    text = format_conversations(spark.createDataFrame(rows, SCHEMA)).select(formatted_text()).first()[0]
    assert text == "### user: hi<next>there</turn>\n### assistant: yes</turn>\n"
