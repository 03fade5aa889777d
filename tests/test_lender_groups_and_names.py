"""Chains of lender owners, county names that point to one county, and denials with
comparable approvals, on small invented tables."""

from __future__ import annotations

import random
from lendscope.operators.geography import recover_counties
from lendscope.operators.lenders import final_holders, lending_groups


def lender(i):
    return f"{i:010d}"


def test_long_chains_circles_and_tails(spark):
    links = {i: i + 1 for i in range(1, 70)}  # ends at 70, which has no row
    links |= {100: 101, 101: 102, 102: 103, 103: 101}  # a tail into a circle
    links |= {200 + i: 200 + (i + 1) % 37 for i in range(37)}  # one large circle
    rows = [(2010, lender(a), lender(b)) for a, b in links.items()] + [(2011, lender(3), lender(2)), (2011, lender(2), lender(1))]
    found = {(r.panel_year, int(r.respondent_id)): int(r.holder_id) for r in final_holders(
        spark.createDataFrame(rows, "panel_year int, respondent_id string, parent_id string")).collect()}
    want = {(2010, i): 70 if i < 100 else 101 if i < 200 else 200 for i in links} | {(2011, 3): 1, (2011, 2): 1}
    assert found == want


def test_groups_count_lenders_and_applications(spark):
    panel = [(2010, lender(1), f" {lender(2)} "), (2010, lender(1), "NA"), (2010, lender(2), lender(2)), (2010, lender(3), "x12y"),
             (2010, lender(4), None), (2011, lender(1), "12-3456789")]
    apps = [(i, 2010, lender(i % 3)) for i in range(9)]
    groups = lending_groups(spark.createDataFrame(panel, "panel_year int, respondent_id string, parent_id string"),
                            spark.createDataFrame(apps, "record_id long, as_of_year int, respondent_id string"))
    assert sorted(map(tuple, groups.collect())) == [
        (2010, lender(1), lender(2), 2, 6), (2010, lender(2), lender(2), 2, 6), (2010, lender(3), lender(3), 1, 0),
        (2010, lender(4), lender(4), 1, 0), (2011, lender(1), "12-3456789", 1, 0)]


def test_names_that_fit_several_counties_stay_open(spark):
    keys = spark.createDataFrame([
        ("NM", "Doña Ana County", "1"), ("NM", "Saint Ana County", "2"), ("LA", "St. Mary Parish", "3"), ("LA", "St. Mare Parish", "4"),
        ("TX", "Lee County", "5"), ("FL", "Lee County", "6"), ("TX", "Bee County", "7")], "state_abbr string, county_name string, county_key string")
    asked = {("NM", "DONA  ANA COUNTY"): ("spelling", "1"), ("NM", "St Ana County"): ("spelling", "2"), ("NM", "Sant Ana County"): ("unmatched", None),
             ("NM", "Dona Ana Count"): ("letter", "1"), ("LA", "Saint Mary Parish"): ("spelling", "3"), ("LA", "St. Marx Parish"): ("unmatched", None),
             (None, "Lee County"): ("unmatched", None), (None, "bee-county"): ("no_state", "7"), ("ZZ", "Bee County"): ("unmatched", None),
             ("TX", None): ("no_name", None), (None, " - "): ("no_name", None), ("TX", "Fee County"): ("unmatched", None)}
    rows = [(i, *names) for i, names in enumerate(asked)] + [(99, "TX", "Lee County")]
    found = recover_counties(spark.createDataFrame(rows, "record_id int, state_abbr string, county_name string"), keys).collect()
    assert {(r.state_abbr, r.county_name): (r.method, r.county_key) for r in found} == asked and len(found) == len(asked)


APPLICATION = ("record_id long, respondent_id string, agency_code int, as_of_year int, loan_type int, loan_purpose int, action_taken int, "
               "applicant_race_1 int, applicant_ethnicity int, loan_amount_000s string, applicant_income_000s string")
