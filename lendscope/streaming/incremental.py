"""Incremental merges: yearly application releases and the lender directory.

Both keep a merge log next to the stored table, written only after a merge
has fully landed. A restarted run reads the log and skips deliveries that
are already merged; a delivery merged twice (re-delivery, or a crash
between landing and logging) changes nothing, because every merge is an
upsert by key.

A release rewrites only the years it touches (old rows not in the delivery,
plus the delivery) as a new version beside the old one, so a merge costs the
size of its years, not of the whole table. Older versions stay readable until
their folders are removed. The lender directory is small
(one row per lender key) and is rewritten as a new numbered snapshot.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lendscope.functions.columns import digits_int, trimmed
from lendscope.sources.tables import distinct_records
from lendscope.sources.writers import write_partitioned

RELEASE_COLUMNS = ("record_id", "as_of_year", "respondent_id", "agency_code", "action_taken", "loan_amount_000s",
                   "applicant_income_000s")
RELEASE_SCHEMA = ("record_id bigint, respondent_id string, agency_code int, action_taken int, loan_amount_000s int, "
                  "applicant_income_000s int, version int, as_of_year int")
LOG_SCHEMA = "delivery string, version int, years array<int>"


def _read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        df = reader.json(path) if schema else reader.parquet(path)
        df.limit(1).collect()
        return df
    except AnalysisException:
        return None


def _merge_log(spark: SparkSession, target: str) -> list[Row]:
    """The merge log of ``target``: one row per delivery."""
    log = _read_or_none(spark, f"{target}/_merge_log", LOG_SCHEMA)
    return [] if log is None else log.collect()


def merged_deliveries(spark: SparkSession, target: str) -> dict[str, int]:
    """Deliveries recorded in the merge log of ``target``, with the version
    each produced."""
    return {r["delivery"]: r["version"] for r in _merge_log(spark, target)}


def _record_merge(spark: SparkSession, target: str, delivery: str, version: int, years: set[int | None] = frozenset()) -> None:
    spark.createDataFrame([(delivery, version, list(years))], LOG_SCHEMA).coalesce(1).write.mode("append").json(
        f"{target}/_merge_log")


def clean_release(batch: DataFrame) -> DataFrame:
    """A delivered batch as curated rows, one per record id."""
    rows = batch.select(*RELEASE_COLUMNS).withColumn("loan_amount_000s", digits_int("loan_amount_000s")) \
        .withColumn("applicant_income_000s", digits_int("applicant_income_000s"))
    return distinct_records(rows)


def merge_release(spark: SparkSession, batch: DataFrame, target: str, delivery: str, moves: bool = True) -> None:
    """Upsert one delivered batch into ``target`` by record id.

    A record already stored is replaced, not added, even if it comes back
    under another year: the years of the delivery and those where its records
    are stored now are written anew, as a new version. The log then switches
    readers to it, so a stop at any point leaves the stored table whole.

    Without ``moves``, none of its records is stored under another year, so those
    years needn't be looked for among all stored records."""
    rows = clean_release(batch)
    log = _merge_log(spark, target)
    version = max((r["version"] for r in log), default=0) + 1
    stored_years = {year for r in log for year in r["years"]}
    years = {r[0] for r in rows.select("as_of_year").distinct().collect()}
    merged = rows.select(*RELEASE_COLUMNS)
    if stored_years and moves:
        years |= {r[0] for r in _matched(read_release_table(spark, target), batch, "left_semi")
                  .select("as_of_year").distinct().collect()}
    if years & stored_years:
        kept = _matched(read_release_table(spark, target).filter(_among(years)), batch, "left_anti")
        merged = merged.unionByName(kept.select(*RELEASE_COLUMNS))
    write_partitioned(merged, f"{target}/data/version={version}", ["as_of_year"], replace_all=True)
    _record_merge(spark, target, delivery, version, years)


def _matched(stored: DataFrame, delivered: DataFrame, how: str) -> DataFrame:
    """Stored rows whose record is (``left_semi``) or isn't (``left_anti``) delivered.
    Both sides are shuffled: a broadcast would take a delivery's ids through the driver."""
    return stored.join(delivered.select("record_id").hint("merge"), "record_id", how)


def any_moves(*tables: DataFrame) -> bool:
    """Whether a record is under more than one year in ``tables``; no year counts as one."""
    year = F.coalesce(F.col("as_of_year").cast("bigint"), F.lit(1 << 40))  # beyond every year
    places = reduce(DataFrame.unionByName, [t.select("record_id", year.alias("year")) for t in tables])
    records = places.dropna().groupBy("record_id").agg((F.min("year") < F.max("year")).alias("moves"))
    return bool(records.agg(F.bool_or("moves")).first()[0])


def _among(years: set[int | None]) -> Column:
    year = F.col("as_of_year")
    return F.when(year.isNull(), F.lit(None in years)).otherwise(year.isin([y for y in years if y is not None]))


def apply_releases(spark: SparkSession, deliveries: Iterable[tuple[str, str]], target: str,
                   limit: int | None = None) -> DataFrame:
    """Merge each (delivery id, Parquet path) in order, skipping deliveries
    the log already holds; ``limit`` stops after that many merges (a job
    stopped mid-way). Returns the stored table.

    Several deliveries are first searched together for records that change their
    year. If there are none, as is usual, no merge reads the ids of the whole table."""
    done = merged_deliveries(spark, target)
    pending = [(delivery, spark.read.parquet(path)) for delivery, path in deliveries if delivery not in done][:limit]
    stored = [read_release_table(spark, target)] if done else []
    moves = len(pending) < 2 or any_moves(*stored, *[batch for _, batch in pending])
    for delivery, batch in pending:
        merge_release(spark, batch, target, delivery, moves)
    return read_release_table(spark, target)


def read_release_table(spark: SparkSession, target: str) -> DataFrame:
    """The stored table: of each year, the version that was logged last."""
    newest: dict[int, set[int | None]] = {}
    seen: set[int | None] = set()
    for row in sorted(_merge_log(spark, target), key=lambda r: -r["version"]):
        newest[row["version"]] = set(row["years"]) - seen
        seen |= set(row["years"])
    current = F.lit(False)
    for version, years in newest.items():
        current |= (F.col("version") == version) & _among(years)
    stored = spark.read.schema(RELEASE_SCHEMA).parquet(f"{target}/data")
    return stored.filter(current).select(*RELEASE_COLUMNS)


DIRECTORY_KEY = ("respondent_id", "agency_code", "respondent_state")


def _year_entries(panel_rows: DataFrame) -> DataFrame:
    """One delivered panel year reduced to one entry per lender key."""
    return (panel_rows.withColumn("respondent_state", trimmed("respondent_state"))
            .groupBy(*DIRECTORY_KEY)
            .agg(F.max(F.when(F.col("respondent_name").isNotNull(),
                              F.struct(F.col("panel_year").alias("year"),
                                       trimmed("respondent_name").alias("name")))).alias("latest"),
                 F.array_sort(F.collect_set("panel_year")).alias("years")))


def merge_directory(old: DataFrame | None, entries: DataFrame) -> DataFrame:
    """Combine a stored directory with new entries by key: the later (year,
    name) wins and year sets are united, so the result does not depend on
    arrival order or on repeated deliveries."""
    if old is None:
        return entries
    o, n = old.alias("o"), entries.alias("n")
    j = o.join(n, [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in DIRECTORY_KEY], "full_outer")
    latest = F.when(F.col("o.latest").isNull(), F.col("n.latest")).when(F.col("n.latest").isNull(), F.col("o.latest")) \
        .otherwise(F.greatest(F.col("o.latest"), F.col("n.latest")))
    years = F.array_sort(F.array_union(F.coalesce(F.col("o.years"), F.array().cast("array<int>")),
                                       F.coalesce(F.col("n.years"), F.array().cast("array<int>"))))
    return j.select(*[F.coalesce(F.col(f"o.{k}"), F.col(f"n.{k}")).alias(k) for k in DIRECTORY_KEY],
                    latest.alias("latest"), years.alias("years"))


def _current_version(spark: SparkSession, target: str) -> int:
    versions = merged_deliveries(spark, target).values()
    return max(versions, default=0)


def merge_panel_year(spark: SparkSession, panel_rows: DataFrame, target: str, delivery: str) -> int:
    """Merge one delivered panel year into the stored directory as a new
    snapshot, then log it. Returns the new version."""
    version = _current_version(spark, target)
    old = _read_or_none(spark, f"{target}/v{version}") if version else None
    new_version = version + 1
    merge_directory(old, _year_entries(panel_rows)).write.mode("overwrite").parquet(f"{target}/v{new_version}")
    _record_merge(spark, target, delivery, new_version)
    return new_version


def apply_panel_years(spark: SparkSession, deliveries: Sequence[tuple[str, str]], target: str,
                      limit: int | None = None) -> DataFrame:
    """Merge each (delivery id, panel Parquet path), skipping logged ones;
    ``limit`` stops after that many merges. Returns the directory."""
    done = merged_deliveries(spark, target)
    merged = 0
    for delivery, path in deliveries:
        if delivery in done:
            continue
        if limit is not None and merged >= limit:
            break
        merge_panel_year(spark, spark.read.parquet(path), target, delivery)
        merged += 1
    return read_directory(spark, target)


def read_directory(spark: SparkSession, target: str) -> DataFrame:
    """The current directory: one row per key with its latest name, first
    and last year and number of years."""
    d = spark.read.parquet(f"{target}/v{_current_version(spark, target)}")
    return d.select(*DIRECTORY_KEY, F.col("latest.name").alias("respondent_name"),
                    F.array_min("years").alias("first_year"), F.array_max("years").alias("last_year"),
                    F.size("years").alias("n_years"))
