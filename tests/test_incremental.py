"""Incremental merges and streams: re-delivery, restarts, arrival order,
and streaming results equal to the batch result over the same rows."""

from __future__ import annotations

from conftest import sf_dir
from lendscope.operators import rates
from lendscope.plans import recommend
from lendscope.streaming import incremental, streams

REL_SCHEMA = ("record_id bigint, as_of_year int, respondent_id string, agency_code int, action_taken int, "
              "loan_amount_000s string, applicant_income_000s string")


def _deliver(spark, base, name, rows):
    path = f"{base}/{name}"
    spark.createDataFrame(rows, REL_SCHEMA).write.mode("overwrite").parquet(path)
    return (name, path)


def test_releases_upsert_and_resume(spark, tmp_path):
    base = str(tmp_path)
    d1 = _deliver(spark, base, "y2010", [(1, 2010, "a", 1, 1, "10", "NA"), (2, 2010, "a", 1, 3, " 7 ", "50"),
                                         (2, 2010, "a", 1, 3, " 7 ", "50")])
    d2 = _deliver(spark, base, "y2011", [(3, 2011, "b", 2, 1, "", "40")])
    d3 = _deliver(spark, base, "y2010b", [(2, 2010, "a", 1, 1, "8", "50"), (4, 2010, "c", 1, 1, "9", "9")])
    deliveries = [d1, d2, (d1[0] + "_again", d1[1]), d3]
    target = f"{base}/table"
    incremental.apply_releases(spark, deliveries, target, limit=2)
    assert sorted(incremental.merged_deliveries(spark, target)) == ["y2010", "y2011"]
    final = incremental.apply_releases(spark, deliveries, target)
    rows = {r["record_id"]: r for r in final.collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[2]["action_taken"] == 1 and rows[2]["loan_amount_000s"] == 8
    assert rows[1]["applicant_income_000s"] is None and rows[3]["loan_amount_000s"] is None
    rerun = incremental.apply_releases(spark, deliveries, target)
    assert rerun.count() == 4


def test_record_redelivered_under_another_year_moves(spark, tmp_path):
    base, target = str(tmp_path), f"{tmp_path}/table"
    first = _deliver(spark, base, "a", [(1, 2010, "a", 1, 1, "1", "1"), (2, 2010, "a", 1, 1, "2", "2"),
                                        (3, 2012, "a", 1, 1, "3", "3"), (5, None, "a", 1, 1, "5", "5")])
    second = _deliver(spark, base, "b", [(1, 2011, "a", 1, 3, "4", "4"), (3, 2011, "a", 1, 3, "4", "4")])
    incremental.apply_releases(spark, [first], target)
    # A version that a stopped run wrote but never logged is not read, and is replaced.
    spark.createDataFrame([(9, 2010)], "record_id long, as_of_year int").write.partitionBy("as_of_year").parquet(
        f"{target}/data/version=2")
    assert incremental.read_release_table(spark, target).count() == 4
    rows = incremental.apply_releases(spark, [first, second], target).collect()
    assert sorted((r["record_id"], r["as_of_year"]) for r in rows if r["as_of_year"]) == [(1, 2011), (2, 2010), (3, 2011)]
    assert len(rows) == 4


def test_stored_ids_are_only_read_if_records_move(spark, tmp_path, monkeypatch):
    searched, matched = [], incremental._matched
    monkeypatch.setattr(incremental, "_matched", lambda stored, delivered, how: (
        searched.append(how), matched(stored, delivered, how))[1])
    base = str(tmp_path)
    still = [_deliver(spark, base, f"y{year}", [(year, year, "a", 1, 1, "1", "1"), (None, year, "a", 1, 1, "1", "1")])
             for year in (2010, 2011, 2012)]
    assert incremental.apply_releases(spark, still, f"{base}/still").count() == 6 and searched == []
    again = _deliver(spark, base, "again", [(2010, 2010, "a", 1, 3, "1", "1")])
    later = _deliver(spark, base, "later", [(2013, 2013, "a", 1, 1, "1", "1")])
    rows = incremental.apply_releases(spark, [*still, again, later], f"{base}/still").collect()
    assert searched == ["left_anti"] and sorted((r["record_id"] or 0, r["action_taken"]) for r in rows) == [
        (0, 1), (0, 1), (0, 1), (2010, 3), (2011, 1), (2012, 1), (2013, 1)]
    for year in (2011, None):  # the first year's record comes back under another, or under none
        moved = _deliver(spark, base, f"to_{year}", [(2010, year, "a", 1, 3, "2", "2")])
        rows = incremental.apply_releases(spark, [*still, moved], f"{base}/moved_{year}").collect()
        assert [(r["as_of_year"], r["action_taken"]) for r in rows if r["record_id"] == 2010] == [(year, 3)] and len(rows) == 6


PANEL_SCHEMA = "panel_year int, respondent_id string, agency_code int, respondent_name string, respondent_state string"


def test_directory_does_not_depend_on_arrival_order(spark, tmp_path):
    years = {
        2008: [(2008, "1", 1, "OLD", "CA "), (2008, "2", 5, "Two", "NY")],
        2012: [(2012, "1", 1, "NEW, N.A.", "CA"), (2012, "1", 1, "NEW, N.A.", "CA")],
        2015: [(2015, "2", 5, "Zwei", "NY"), (2015, "2", 5, "Deux", "NY")],
    }
    paths = {}
    for y, rows in years.items():
        paths[y] = f"{tmp_path}/p{y}"
        spark.createDataFrame(rows, PANEL_SCHEMA).write.parquet(paths[y])
    results = []
    for order in ([2008, 2012, 2015], [2015, 2008, 2012, 2008]):
        target = f"{tmp_path}/dir_{'_'.join(map(str, order))}"
        deliveries = [(f"d{i}_{y}", paths[y]) for i, y in enumerate(order)]
        incremental.apply_panel_years(spark, deliveries, target, limit=1)
        out = incremental.apply_panel_years(spark, deliveries, target)
        results.append(sorted(map(tuple, out.collect())))
    assert results[0] == results[1]
    assert results[0] == [("1", 1, "CA", "NEW, N.A.", 2008, 2012, 2), ("2", 5, "NY", "Zwei", 2008, 2015, 2)]


APP_SCHEMA = ("record_id bigint, as_of_year int, state_code string, applicant_race_1 int, applicant_ethnicity int, "
              "action_taken int")


def test_stream_rates_equal_the_batch_report_after_a_restart(spark, tmp_path):
    rows = [(i, 2010 + i % 3, ["06", "6", None, "36"][i % 4], 1 + i % 6, 1 + i % 3, 1 + i % 4) for i in range(400)]
    schema = spark.createDataFrame([], APP_SCHEMA).schema
    source = f"{tmp_path}/source"
    spark.createDataFrame(rows[:250], APP_SCHEMA).coalesce(1).write.parquet(f"{source}/f1")
    args = (spark, f"{source}/*", f"{tmp_path}/ckpt", f"{tmp_path}/sink", schema)
    streams.stream_denial_rates(*args)
    spark.createDataFrame(rows[200:], APP_SCHEMA).coalesce(1).write.parquet(f"{source}/f2")
    got = streams.stream_denial_rates(*args)
    batch = rates.denial_by_year_state(spark.createDataFrame(rows, APP_SCHEMA))
    cols = ["as_of_year", "state_code", "approved", "denied", "total", "denial_rate"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == \
        sorted(map(tuple, batch.select(*cols).collect()), key=str)


REQUEST_SCHEMA = ("applicant_id bigint, received_at timestamp, state_code string, income bigint, loan_amount bigint, "
                  "applicant_sex int, applicant_race_1 int, applicant_ethnicity int")


def test_request_stream_answers_each_request_once_over_a_restart(spark, tmp_path):
    # Made-up requests; the second file repeats one of the first.
    rows = [(i, None, "06" if i % 2 else "VI", 50_000, 100_000, 1, 5, 2) for i in range(6)]
    schema = spark.createDataFrame([], REQUEST_SCHEMA).schema
    args = (spark, f"{tmp_path}/source/*", f"{tmp_path}/checkpoint", f"{tmp_path}/sink", schema)
    spark.createDataFrame(rows[:4], REQUEST_SCHEMA).write.parquet(f"{tmp_path}/source/a")
    assert streams.stream_request_validation(*args).count() == 4
    spark.createDataFrame(rows[3:], REQUEST_SCHEMA).write.parquet(f"{tmp_path}/source/b")
    got = streams.stream_request_validation(*args).collect()
    assert sorted((r["applicant_id"], r["valid"]) for r in got) == [(i, i % 2 == 1) for i in range(6)]


def test_recommendation_stream_answers_each_request_once_over_a_restart(spark, tmp_path):
    """The second file repeats a request of the first; both runs together give the batch answers."""
    data_dir = sf_dir("sf0.001")
    model, grid = recommend.load_approval_model(spark, data_dir)
    requests = spark.read.parquet(f"{data_dir}/applicant_requests.parquet").orderBy("applicant_id").collect()
    schema = spark.read.parquet(f"{data_dir}/applicant_requests.parquet").schema
    args = (spark, f"{tmp_path}/source/*", f"{tmp_path}/checkpoint", f"{tmp_path}/sink", schema, model, grid)
    half = len(requests) // 2
    spark.createDataFrame(requests[:half], schema).write.parquet(f"{tmp_path}/source/a")
    first = {r["applicant_id"] for r in streams.stream_recommendations(*args).collect()}
    assert first and first <= {r["applicant_id"] for r in requests[:half]}
    spark.createDataFrame(requests[half - 5:], schema).write.parquet(f"{tmp_path}/source/b")
    columns = ["applicant_id", "rank", "respondent_id", "agency_code", "peak_probability"]
    got = streams.stream_recommendations(*args).select(*columns).collect()
    want = recommend.recommend_lenders(spark, data_dir).select(*columns).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
