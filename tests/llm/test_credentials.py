"""Secrets in plain sight and in nested encodings. All credentials here are made up for the test."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import re
import zlib
from urllib.parse import quote

import pytest
from llm_rows import odd_documents, tables

from lendscope.llm import credentials
from lendscope.llm.credentials import find_in_text, find_secrets

SECRET = "password = 'tr0ub4dor-and-3'"
VALUE_END = len(SECRET) - 1


def b64(data):
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


def found(text):
    return {(k, s, e): n for s, k, e, n in find_in_text(text)[0]}


def test_plain_secrets():
    # 'Token: token' is matched as one and its value is too short, so what follows isn't an assignment.
    text = f"é {SECRET} AKIAABCDEFGHIJKL0 token=short Token: token : abcdefgh " + "0a" * 16 + " AKIASHORT " + "f" * 31
    assert [(text[s:e], k, n) for s, k, e, n in find_in_text(text)[0]] == [
        (SECRET[:-1], 0, 0), ("AKIAABCDEFGHIJKL0", 1, 0), ("0a" * 16, 2, 0)]
    assert found("TOKEN='12345678' ſecret=12345678 api_key\":\"k.e_y+/=-1") == {(0, 0, 15): 0, (0, 33, 53): 0}


@pytest.mark.parametrize("wrap", [
    lambda s: "".join(f"%{b:02x}" for b in s.encode()), lambda s: quote(quote(quote(s, safe=""), safe=""), safe=""),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s), b64, lambda s: b64(b64(b64(s))), lambda s: b64(gzip.compress(s.encode())),
    lambda s: b64(zlib.compress(bz2.compress(s.encode()))), lambda s: quote(b64(quote(b64(s), safe="")), safe=""),
    lambda s: base64.urlsafe_b64encode(("é€😀ÿþ?>" * 3 + s).encode()).decode().rstrip("="),
    lambda s: "some/path/to/" + b64(s), lambda s: "session-" + b64(s)])
def test_wrapped_secrets_are_found_where_they_stand(wrap):
    text = "é before " + wrap(SECRET) + " after"
    spans = [s for s in found(text) if found(text)[s] > 0]
    assert spans and all(k == 0 and 9 <= s < e <= len(text) - 6 for k, s, e in spans)


def test_spans_are_as_narrow_as_the_encoding_allows():
    inner = "x" * 300 + SECRET + "y" * 300
    (_, start, end), = found(b64(inner))
    assert (start, end) == (400, 400 + -(-VALUE_END // 3) * 4)
    text = "a%20b " + SECRET.replace("=", "%3D") + " c%20d"
    assert {text[s:e] for _, s, e in found(text)} == {SECRET.replace("=", "%3D")[:-1]}


def test_fixpoint_and_archives_that_expand_without_end(monkeypatch):
    assert found("%25" * 1000 + "%" * 3000) == {}
    assert find_in_text("%2525252525252541" * 50)[0] == []
    monkeypatch.setattr(credentials, "MOST_EXPANDED", 10_000)
    bomb = b64(zlib.compress(b"a" * 1_000_000))
    assert find_in_text(f"{bomb} {SECRET}") == ([(len(bomb) + 1, 0, len(bomb) + 1 + VALUE_END, 0)], 1)


def test_documents(spark):
    docs = odd_documents(spark)
    told = find_secrets(docs)
    assert told.columns == [c for c in docs.columns if c != "text"] + ["secrets", "closed_layers"]
    assert told.count() == docs.count() and told.where("size(secrets) > 0").count() == 0
    assert find_secrets(docs.limit(0)).count() == 0
    long = spark.createDataFrame([("word " * 400_000 + SECRET + " a%20b",), ("z" * 2_000_000,)], "text string")
    assert sorted(len(r.secrets) for r in find_secrets(long).collect()) == [0, 1]


def test_plain_secrets_of_stored_documents(spark, tables):
    from lendscope.llm.queries import document_secrets
    folder = tables
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    patterns = [r"(?i:(?:password|passwd|secret|token|api_?key))[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", "(AKIA[A-Z0-9]+)", "([0-9a-f]+)"]
    for r in document_secrets(spark, folder).collect():
        plain = sorted((m.start(), k, m.end()) for k, (p, least) in enumerate(zip(patterns, (8, 16, 32)))
                       for m in re.finditer(p, texts[r.doc_id], re.A) if len(m[1]) >= least)
        told = ",".join(f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in plain)
        assert r.base_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert r.n_assign + r.n_access + r.n_hex == len(plain) and set(filter(None, told.split(","))) <= set(r.spans.split(","))
