"""Structured Streaming jobs over arriving files.

Every job reads a folder of Parquet files as an append-only stream, keeps
its progress in a checkpoint folder (so a restart neither loses nor repeats
input) and writes through ``foreachBatch`` into folders named by the batch
id, so a re-executed batch overwrites its own output instead of adding to
it. ``run_available`` processes what has arrived and stops, which suits
scheduled runs; the same queries run continuously with a processing-time
trigger.

Deduplication state: applications and requests are de-duplicated on their
key for the whole stream (a repeat in a later file counts once, however
late), which keeps one key per record in the state store; at scale use the
RocksDB state store provider, which keeps that state on local disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendscope.functions.columns import cohort_condition, is_decided, state_fips
from lendscope.operators import recommend
from lendscope.operators.clean import valid_requests_in_thousands, validate_applicants
from lendscope.operators.rates import rate_counts, with_totals

APPLICATION_STREAM_COLUMNS = ("record_id", "as_of_year", "state_code", "applicant_race_1", "applicant_ethnicity",
                              "action_taken")


def read_file_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream, oldest files first. A batch takes
    all files that have arrived, or at most ``files_per_batch``."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Process every file present now, then stop; progress is checkpointed."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def denial_rate_stream(apps: DataFrame) -> DataFrame:
    """Streaming (year, state) denial rates over distinct records of the
    rates cohort under the strict policy."""
    rows = (apps.select(*APPLICATION_STREAM_COLUMNS).filter(is_decided("decided") & cohort_condition("rates"))
                .dropDuplicates(["record_id"])
                .withColumn("state_code", state_fips("state_code")))
    return rows.groupBy("as_of_year", "state_code").agg(*rate_counts("decided"))


def store_changes(changed: DataFrame, sink: str, batch_id: int) -> None:
    """Keep the rows that a batch changed. What earlier batches stored stays in place, so
    readers are never without a report, and a repeated batch replaces its own rows only."""
    changed.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")


def current_rows(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The report that ``store_changes`` keeps: the latest row of each key."""
    rows = spark.read.parquet(sink)
    values = [c for c in rows.columns if c not in [*keys, "batch"]]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("v")).select(*keys, "v.*")


def stream_denial_rates(spark: SparkSession, source: str, checkpoint: str, sink: str, schema,
                        files_per_batch: int | None = None) -> DataFrame:
    """Keep the (year, state) report current while application files arrive:
    each batch adds the rows it changed. Returns the current report."""
    agg = denial_rate_stream(read_file_stream(spark, source, schema, files_per_batch))
    run_available(agg.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: store_changes(with_totals(batch), sink, batch_id)), checkpoint)
    return current_rows(spark, sink, ["as_of_year", "state_code"]).select(
        "as_of_year", "state_code", "approved", "denied", "total", "denial_rate")


def daily_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests per day of submission (UTC) and state: how many, how many of
    them arrived on a later day, and when the last one did. Works on streams and tables."""
    def utc_day(c: str) -> Column:
        return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))

    day = utc_day("submitted_at")
    return (requests.select("applicant_id", "submitted_at", "received_at", "state_code").dropDuplicates(["applicant_id"])
            .groupBy(day.alias("day"), state_fips("state_code").alias("state_code"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(utc_day("received_at") > day).alias("late"),
                 F.max("received_at").alias("last_received")))


def stream_daily_requests(spark: SparkSession, source: str, checkpoint: str, sink: str, schema,
                          files_per_batch: int | None = None) -> DataFrame:
    """Keep the demand per day and state current while requests arrive. A late request
    corrects the row of the day it was submitted, however long ago: no watermark closes
    a day, at the price of one key per request in the state store."""
    agg = daily_requests(read_file_stream(spark, source, schema, files_per_batch))
    run_available(agg.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: store_changes(batch, sink, batch_id)), checkpoint)
    return current_rows(spark, sink, ["day", "state_code"])


def _distinct_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["applicant_id"])


def stream_request_validation(spark: SparkSession, source: str, checkpoint: str, sink: str, schema,
                        files_per_batch: int | None = None) -> DataFrame:
    """Validate requests as they arrive: valid ones go to the scoring input,
    invalid ones to a quarantine table with their errors. Returns both,
    read back."""
    checked = validate_applicants(_distinct_requests(read_file_stream(spark, source, schema, files_per_batch)))
    out = checked.select("applicant_id", "valid", "errors", F.col("state_fips").alias("state_code"), "income",
                         "loan_amount", "received_at")

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.filter("valid").write.mode("overwrite").parquet(f"{sink}/scoring_input/batch={batch_id}")
        batch.filter("NOT valid").write.mode("overwrite").parquet(f"{sink}/quarantine/batch={batch_id}")
        batch.unpersist()

    run_available(out.writeStream.foreachBatch(route), checkpoint)
    cols = ["applicant_id", "valid", "errors", "state_code", "income", "loan_amount"]
    return (spark.read.parquet(f"{sink}/scoring_input").select(*cols)
            .unionByName(spark.read.parquet(f"{sink}/quarantine").select(*cols)))


def stream_recommendations(spark: SparkSession, source: str, checkpoint: str, sink: str, schema, model,
                           grid, top: int = 5, files_per_batch: int | None = None) -> DataFrame:
    """Answer each arriving valid request with its ``top`` lenders.

    The model and grid are loaded once by the caller and reused by every
    batch; a request's grid rows all stem from its own row, so ranking
    within a batch is complete."""
    reqs = valid_requests_in_thousands(_distinct_requests(read_file_stream(spark, source, schema, files_per_batch)))

    def answer(batch: DataFrame, batch_id: int) -> None:
        scored = recommend.score_pairs(recommend.scoring_features(batch), model, grid)
        ranked = recommend.rank_lenders(recommend.peak_by_lender(scored), top)
        (ranked.select("applicant_id", "rank", "respondent_id", "agency_code", "peak_probability")
               .write.mode("overwrite").parquet(f"{sink}/answers/batch={batch_id}"))

    run_available(reqs.writeStream.foreachBatch(answer), checkpoint)
    return spark.read.parquet(f"{sink}/answers").select("applicant_id", "rank", "respondent_id", "agency_code",
                                                        "peak_probability")
