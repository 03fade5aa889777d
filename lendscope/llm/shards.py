"""Spread documents over shards of near-equal bytes by sampled splitters.

Texts are ordered by their hash, so equal texts lie together. A size-weighted
sample of the hashes gives quantile boundaries for many small ranges. Then all
bytes are counted per range: ranges that turn out overfull, as one much copied
text makes them, are subdivided by document, and neighbouring ranges fill the
shards one after the other.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.common import packed, stored, unpacked, with_running_totals

SHARDS = 24
#: Ranges for each shard, samples for each range, and parts of an overfull range.
RANGES_PER_SHARD, SAMPLES_PER_RANGE, PARTS = 32, 16, 128
#: Bytes of a record besides its text.
RECORD_BYTES = 8


def splitters(rows: DataFrame, total: int, ranges: int) -> list[float]:
    """Boundaries between ranges of about equal bytes, from a sample of
    ``position`` that each row enters with a chance in proportion to ``size``."""
    step = max(1.0, total / (ranges * SAMPLES_PER_RANGE))
    chance = F.pmod(F.xxhash64("text_hash", "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(chance * step < F.col("size")).select("position", F.greatest("size", F.lit(step)).alias("bytes"))
    drawn = np.array(sorted(tuple(r) for r in sample.collect())).reshape(-1, 2)
    if not len(drawn):
        return []
    share = np.cumsum(drawn[:, 1]) / drawn[:, 1].sum()
    at = np.searchsorted(share, np.arange(1, ranges) / ranges)
    return np.unique(drawn[np.minimum(at, len(drawn) - 1), 0]).tolist()


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place each document: (doc_id, text_hash, size, text_crc32, shard, slot),
    one row per input row.

    ``size`` is the text's UTF-8 bytes plus RECORD_BYTES; a null text has none
    and the checksum of an empty one. ``slot`` counts each shard's rows from 0
    without gaps. Equal texts share a shard unless they fill more than a range or
    lie on a boundary. Equal rows are placed like any others. Only ``doc_id`` and
    ``text`` are read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "shard-sizes")
    rows = rows.withColumn("position", F.col("text_hash").cast("double"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    bounds = [-float("inf"), *splitters(rows, total, ranges), float("inf")]
    rows = Bucketizer(splits=bounds if len(bounds) > 2 else [-float("inf"), 0.0, float("inf")],
                      inputCol="position", outputCol="_range").transform(rows)
    rows = rows.withColumn("_range", F.col("_range").cast("int")).withColumn(
        "_part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(PARTS)).cast("int"))

    # At most ranges x PARTS rows, whatever the input.
    counted = rows.groupBy("_range", "_part").agg(F.sum("size")).collect()
    cells = docs.sparkSession.createDataFrame(
        place_cells(counted, total, ranges, shards), "_r int, _p int, shard int, _cell int")
    placed = rows.join(F.broadcast(cells), (F.col("_range") == F.col("_r")) & (F.col("_part") == F.col("_p")))
    ordered = [F.col(c) for c in ("text_hash", "doc_id", "size")]
    return with_running_totals(placed, ["shard"], F.col("_cell"), ordered, "size").select(
        "doc_id", "text_hash", "size", "text_crc32", "shard", F.col("rank").alias("slot"))


def place_cells(counted: list, total: int, ranges: int, shards: int) -> list[tuple[int, int, int, int]]:
    """(range, part, shard, cell) for the bytes counted per (range, part).

    A range stays whole, as one cell, unless it holds over twice its due.
    """
    by_range: dict[int, dict[int, int]] = {}
    for at, part, size in counted:
        by_range.setdefault(at, {})[part] = size
    placed, before, cell = [], 0, 0
    for at, parts in sorted(by_range.items()):
        whole = sum(parts.values()) <= 2 * total / ranges
        for group in [sorted(parts)] if whole else [[p] for p in sorted(parts)]:
            size = sum(parts[p] for p in group)
            shard = min(shards - 1, int((before + size / 2) * shards / total))
            placed += [(at, p, shard, cell) for p in group]
            before, cell = before + size, cell + 1
    return placed


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The whole documents with their ``shard`` and ``slot``; columns of those
    names are replaced.

    Rows equal in id and text are told apart by counting them.
    """
    keys = [F.col("doc_id"), F.col("_hash")]
    docs = docs.drop("shard", "slot")
    rows = packed(docs, "doc_id", "text").withColumn("_hash", F.xxhash64("text"))
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy("_hash"))
    places = assign_shards(docs, shards).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), "shard", "slot")
    places = places.withColumn("_m", F.row_number().over(
        Window.partitionBy("_doc_id", "_text_hash").orderBy("shard", "slot")))
    return rows.withColumn("_n", nth).join(
        places, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_hash") == F.col("_text_hash"))
        & (F.col("_n") == F.col("_m"))).select(*unpacked(docs.columns, "doc_id", "text"), "shard", "slot")
