"""Invariants on generated inputs: report grains sum to each other, the
lender directory has a unique key that ignores row order and repeats, the
lender join never adds rows, and county matching partitions its input."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from lendscope.operators import geography, lenders, rates

SETTINGS = settings(max_examples=12, deadline=None)

APP_SCHEMA = ("record_id bigint, as_of_year int, respondent_id string, agency_code int, action_taken int, "
              "state_code string, applicant_race_1 int, applicant_ethnicity int")

app_rows = st.lists(st.tuples(
    st.integers(2007, 2009), st.sampled_from(["0000000001", "0000000002", "33-1111111"]), st.sampled_from([1, 2, 9]),
    st.integers(1, 8), st.sampled_from(["06", "6", " 36 ", "NA", "", None, "123", "72"]),
    st.one_of(st.none(), st.integers(1, 8)), st.one_of(st.none(), st.integers(1, 5))), min_size=1, max_size=40)

panel_rows = st.lists(st.tuples(
    st.integers(2007, 2017), st.sampled_from(["0000000001", "0000000002"]), st.sampled_from([1, 2]),
    st.sampled_from(["Alpha Bank", "ALPHA BANK", "Beta, N.A.", " Gamma "]), st.sampled_from(["CA", "CA  ", "NY"])),
    min_size=1, max_size=20)


def _apps(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], APP_SCHEMA)


@SETTINGS
@given(rows=app_rows)
def test_grains_sum_to_each_other(spark, rows):
    out = rates.denial_rate_grains(_apps(spark, rows)).collect()
    totals = {}
    for r in out:
        assert r["approved"] + r["denied"] == r["total"]
        totals[r["grain"]] = totals.get(r["grain"], 0) + r["total"]
    assert len(set(totals.values())) <= 1


@SETTINGS
@given(rows=panel_rows)
def test_directory_key_is_unique_and_order_free(spark, rows):
    schema = "panel_year int, respondent_id string, agency_code int, respondent_name string, respondent_state string"
    one = lenders.consolidate_panels(spark.createDataFrame(rows, schema)).collect()
    again = lenders.consolidate_panels(spark.createDataFrame(list(reversed(rows)) + rows[:3], schema)).collect()
    keys = [(r["respondent_id"], r["agency_code"], r["respondent_state"]) for r in one]
    assert len(keys) == len(set(keys))
    assert sorted(map(tuple, one)) == sorted(map(tuple, again))


@SETTINGS
@given(rows=app_rows, panel=panel_rows)
def test_lender_join_never_adds_rows(spark, rows, panel):
    schema = "panel_year int, respondent_id string, agency_code int, respondent_name string, respondent_state string"
    p = spark.createDataFrame(panel, schema)
    apps = lenders.applications_with_postal_state(_apps(spark, rows))
    joined = lenders.attach_lender(apps, lenders.consolidate_panels(p)).select("record_id").collect()
    ids = [r[0] for r in joined]
    assert len(ids) == len(set(ids)) <= len(rows)
    anywhere = lenders.attach_lender(apps, lenders.latest_lender_rows(p), match_state=False).select("record_id")
    assert set(ids) <= {r[0] for r in anywhere.collect()}


@SETTINGS
@given(names=st.lists(st.tuples(st.sampled_from(["Doña Ana County", "Dona Ana County", "Bernalillo County", None]),
                                st.sampled_from(["NM", "nm", None])), min_size=1, max_size=15))
def test_matched_and_unmatched_partition_the_records(spark, names):
    counties = spark.createDataFrame([("35", "013", "35013", "Doña Ana County"), ("35", "001", "35001",
                                                                                  "Bernalillo County")],
                                     "statefp string, countyfp string, geoid string, namelsad string")
    states = spark.createDataFrame([("35", "NM")], "statefp string, stusps string")
    keys = geography.county_keys(counties, states)
    apps = spark.createDataFrame([(i, s, c) for i, (c, s) in enumerate(names)],
                                 "record_id int, state_abbr string, county_name string")
    matched = {r[0] for r in geography.attach_geography(apps, keys).select("record_id").collect()}
    unmatched = {r[0] for r in geography.unmatched_geography(apps, keys).select("record_id").collect()}
    assert matched.isdisjoint(unmatched) and matched | unmatched == set(range(len(names)))
    audit = geography.match_audit(apps, keys).collect()
    assert sum(r["n"] for r in audit) == len(names)
