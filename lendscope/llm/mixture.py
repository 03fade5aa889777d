"""Mix sources to target weights by a low-discrepancy schedule.

Each source's documents are put in a shuffled order and cut into blocks of
equally many words. The schedule's slots are the points of the golden-ratio
sequence: each point falls into the share of one source, so after any number of
slots every source has had its share, give or take a few. A source's slots take
its blocks in turn, starting over after the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.common import WHITE_SPACE_WORD, packed, stored, unpacked, with_running_totals

#: Relative weights, given to the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words to take, as a share of all words there are.
TOTAL_SHARE = 1.5
#: A source is taken at most so many times over.
MAX_REPEATS = 2
#: Words in a block, and how many blocks a source has at least if its words suffice.
BLOCK_WORDS, LEAST_BLOCKS = 1024, 512
#: Slots ranked together, and hash ranges that a source's documents are ordered in.
SLOTS_PER_BUCKET, BUCKETS = 1 << 16, 1024
#: Cells of the unit interval by which slots find the share that they fall into.
CELLS = 1024
GOLDEN_RATIO = 0.6180339887498949


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets for (source, source_size): adds ``target``, the words to take.

    Sources share the total by weight. What would exceed MAX_REPEATS times a
    source's own words is shared among the others, again by weight. Sources are
    ranked in one task, which sees one row per source.
    """
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    ranked = sizes.withColumn("weight", F.get(weights, (F.row_number().over(
        Window.orderBy(F.col("source").isNull(), "source")) - 1) % len(WEIGHTS)))
    cap = MAX_REPEATS * F.col("source_size")
    by_ratio = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = TOTAL_SHARE * F.sum("source_size").over(everything)
    # A level at which all sources before this one are capped and the rest share what is left.
    levels = ranked.withColumn("level", (total - F.coalesce(F.sum(cap).over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    level = F.min(F.when(cap >= F.col("level") * F.col("weight"), F.struct(cap / F.col("weight"), "level"))).over(everything)
    return levels.select("source", "source_size", F.coalesce(
        F.least(cap.cast("double"), level["level"] * F.col("weight")), F.lit(0.0)).alias("target"))


def schedule(targets: DataFrame) -> DataFrame:
    """(slot, source, block) for (source, target, n_blocks, block_words)."""
    slots = targets.select("*", (F.col("target") / F.col("block_words")).alias("slots"))
    to_here = Window.orderBy(F.col("source").isNull(), "source")
    total = F.sum("slots").over(Window.partitionBy())
    shares = slots.select("source", "n_blocks", F.round(total).cast("long").alias("total"),
                          (F.sum("slots").over(to_here) / total).alias("high"))
    shares = shares.withColumn("low", F.coalesce(F.lag("high").over(to_here), F.lit(0.0)))
    cells = shares.where("low < high").select("*", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell"))
    n = shares.agg(F.max("total")).first()[0] or 0
    points = targets.sparkSession.range(n).select(
        F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN_RATIO % 1).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS))
    owned = points.join(cells, "cell").where("point >= low AND point < high").select(
        "slot", "source", "n_blocks", F.lit(1).alias("one"))
    ranked = with_running_totals(owned, ["source"], F.expr(f"slot div {SLOTS_PER_BUCKET}"), [F.col("slot")], "one")
    return ranked.where(F.col("rank") < MAX_REPEATS * F.col("n_blocks")).select(
        "slot", "source", (F.col("rank") % F.col("n_blocks")).alias("block"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """How much of each document the mix takes: (doc_id, source, text_hash, size,
    source_size, target, taken), one row per input row.

    ``size`` counts words between white space, ``taken`` the words that the
    schedule takes from the document, repeats counted. Null and empty texts have
    size 0 and are never taken. Documents without a source form one, the last.
    The order within a source is a hash of id and text, so reruns agree; rows
    equal in both can stand for each other. Other columns are not read.
    """
    rows = docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("text_hash"),
                       F.coalesce(F.regexp_count("text", F.lit(WHITE_SPACE_WORD)), F.lit(0)).cast("long").alias("size"))
    rows = stored(rows, "mixture-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes).withColumn("block_words", F.greatest(F.lit(1), F.least(
        F.lit(BLOCK_WORDS), F.expr(f"source_size div {LEAST_BLOCKS}"))))
    targets = targets.withColumn("n_blocks", F.ceil(F.col("source_size") / F.col("block_words")))
    times = schedule(targets).groupBy("source", "block").agg(F.count(F.lit(1)).alias("times")).select(
        F.col("source").alias("_source"), F.col("block").alias("_block"), "times")

    bucket = F.pmod(F.shiftright("text_hash", 20), F.lit(BUCKETS))
    placed = with_running_totals(rows, ["source"], bucket, [F.col("text_hash"), F.col("doc_id"), F.col("size")], "size")
    known = targets.select(F.col("source").alias("_s"), "source_size", "target", "block_words")
    words = F.col("block_words")
    pieces = placed.join(known, F.col("source").eqNullSafe(F.col("_s"))).select(
        "*", F.explode_outer(F.when(F.col("size") > 0, F.sequence(
            F.expr("start div block_words"), F.expr("(start + size - 1) div block_words")))).alias("block"))
    inside = (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * words)
              - F.greatest(F.col("start"), F.col("block") * words))
    return (pieces.join(times, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")), "left")
            .groupBy("doc_id", "source", "text_hash", "size", "source_size", "target", "rank")
            .agg(F.coalesce(F.sum(inside * F.col("times")), F.lit(0)).alias("taken")).drop("rank"))


def take_mixture(docs: DataFrame) -> DataFrame:
    """The documents of the mix, whole rows, repeated as often as taken.

    A document that the mix takes in part is kept if that is half of it or more. A
    text listed under several sources is taken for each as often as that source's
    share asks; of rows equal in id, text and source, one stands for all.
    """
    copies = (mix_sources(docs).where("taken > 0").groupBy("doc_id", "text_hash", "source")
              .agg(F.sum(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_copies")).where("_copies > 0")
              .select("_copies", *[F.col(c).alias(f"_{c}") for c in ("text_hash", "doc_id", "source")]))
    own = "doc_id", "text", "source"
    chosen = packed(docs, *own).withColumn("_hash", F.xxhash64("doc_id", "text")).join(
        copies, (F.col("_hash") == F.col("_text_hash")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
        & F.col("source").eqNullSafe(F.col("_source")))
    return (chosen.dropDuplicates(["_hash", "_doc_id", "_source"])
            .select("*", F.explode(F.array_repeat(F.lit(0), F.col("_copies"))))
            .select(*unpacked(docs.columns, *own)))
