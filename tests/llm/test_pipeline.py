"""Each stage keeps whole documents, whatever other columns they have."""

from __future__ import annotations

import pytest
from llm_rows import odd_documents, tables
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["_hash", "_doc_id", "_text_hash", "_copies", "_x", "_words0", "n_words", "others", "target", "a.b"]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_pass_odd_rows_and_clashing_columns(spark, tables, name, stage):
    docs = odd_documents(spark).withColumns({c: F.concat(F.lit(c), F.coalesce("text", F.lit(""))) for c in CLASHING})
    kept = stage(spark, docs, tables)
    assert set(docs.columns) <= set(kept.columns)
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert kept.columns == docs.columns
    rows, given = kept.collect(), {(r.doc_id, r.text): r for r in docs.collect()}
    replaced = set(kept.columns) - set(docs.columns) | {"shard"} if kept.columns != docs.columns else set()
    for r in rows:
        assert all(r[c] == given[r.doc_id, r.text][c] for c in docs.columns if c not in replaced)
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_documents_pass_all_stages(spark, tables):
    sharded = corpus_pipeline.run(spark, tables)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert sharded.count() > 0 and sharded.select(*docs.columns).exceptAll(docs.union(docs)).count() == 0
