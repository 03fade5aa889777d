"""Helpers shared by the text operators: stored intermediates, byte access to
Arrow text columns, running totals and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lendscope.session import run_dir

WHITE_SPACE_WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage: later jobs read the files instead of repeating the work,
    and a lost executor costs only its unfinished tasks.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8_values(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a text column, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` and one column ``others`` that holds the rest, so that
    none can clash with the names an operator adds. ``unpacked`` undoes it."""
    rest = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("none"), *rest).alias("others"))


def unpacked(columns: list[str], *used: str) -> list[Column]:
    """The columns of documents that were ``packed``, to select from the result."""
    return [F.col(c if c in used else f"others.c{i}").alias(c) for i, c in enumerate(columns)]


def map_text(df: DataFrame, per_text: Callable[[bytes | None], tuple], schema: str,
             keep_text: bool = False) -> DataFrame:
    """Add the columns of ``schema``, computed from each whole ``text``.

    ``per_text`` gets the text's UTF-8 bytes or None. The other columns pass
    through, and the text too if ``keep_text``.
    """
    source = df.select(*[c for c in df.columns if c != "text"], "text")
    added = StructType.fromDDL(schema)
    types = [to_arrow_type(f.dataType) for f in added]
    out_schema = StructType((source if keep_text else source.drop("text")).schema.fields + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [per_text(t) for t in utf8_values(batch.column(batch.num_columns - 1))]
            columns = zip(*rows) if rows else [()] * len(types)
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            kept = batch.columns if keep_text else batch.columns[:-1]
            yield pa.RecordBatch.from_arrays(kept + arrays, names=out_schema.names)

    return source.mapInArrow(run, out_schema)


def with_running_totals(df: DataFrame, keys: list[str], bucket: Column, order: list[Column], size: str) -> DataFrame:
    """Add ``start`` (sum of ``size`` before the row) and ``rank`` (rows before
    it) in each group of ``keys``, rows ordered by ``bucket``, then ``order``.

    A group of any size is spread over its buckets: totals per bucket are
    summed first, and each bucket then counts on from its own offset.
    """
    rows = df.withColumn("_bucket", bucket)
    totals = rows.groupBy(*keys, "_bucket").agg(F.sum(size).alias("_size"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_size0"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows0"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    local = rows.select(
        "*", (F.row_number().over(within) - 1).alias("_row"),
        F.coalesce(F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_sum"))
    match = F.col("_bucket").eqNullSafe(F.col("_b"))
    for k in keys:
        match &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    return local.join(offsets, match).select(
        *df.columns, (F.col("_size0") + F.col("_sum")).alias("start"), (F.col("_rows0") + F.col("_row")).alias("rank"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the long pairs (a, b): (node, root), where root
    is the smallest node reachable.

    Alternates two contractions until nothing changes: every node points its
    larger neighbours, then its smaller ones, at the smallest neighbour. The
    edges are stored after each round, so the plan stays short.
    """
    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "components")
    while True:
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("u"), F.least("a", "m").alias("m"))
        large = (both.join(lowest, F.col("a") == F.col("u")).where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), "m")
        small = (large.join(least, F.col("a") == F.col("u"))
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct())
        after = stored(small, "components")
        stars = after.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        roots = after.select(F.col("b").alias("a")).distinct()
        unfinished = stars.where("n > 1").select("a").union(roots.join(stars, "a").select("a"))
        current = after
        if unfinished.isEmpty():
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))


def labelled_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, root, component_id) for nodes (node, label): the smallest node and
    the smallest label reachable through the edges (a, b), its own included."""
    found = components(edges)
    linked = found.union(found.select(F.col("root").alias("node"), "root").distinct())
    rooted = nodes.join(linked.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").select(
        "node", "label", F.coalesce("root", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("label").alias("component_id"))
    return rooted.join(smallest, "root").select("node", "root", "component_id")
