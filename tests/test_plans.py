"""Physical plan shapes: profiles scan their input once, reports run
without Python evaluation and with filters pushed into the scan, and the
lender and county joins broadcast their small side."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from conftest import data_root
from lendscope.functions.columns import digits_int, state_fips
from lendscope.operators import geography, lenders, profile, rates
from lendscope.plans import lenders as lender_jobs
from lendscope.plans import reports
from lendscope.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def scans(plan: str) -> int:
    """Number of Parquet scan nodes in a formatted plan."""
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE))


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


def test_flagship_report_is_one_scan_with_pushed_filters(spark, data_dir):
    plan = plan_of(rates.denial_rate_grains(tables.applications(spark, data_dir, *reports.RATE_COLUMNS)))
    assert scans(plan) == 1
    assert "PushedFilters: [In(action_taken, [1,2,3])" in plan
    assert "ReadSchema: struct<record_id:bigint,as_of_year:int,action_taken:int,state_code:string," in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_coded_profile_reads_its_input_once(spark, data_dir):
    apps = tables.applications(spark, data_dir, "loan_amount_000s", "applicant_income_000s", "action_taken",
                               "state_code", "county_code")
    fields = {"loan_amount_000s": digits_int("loan_amount_000s"), "state_code": state_fips("state_code"),
              "action_taken": apps["action_taken"]}
    plan = plan_of(profile.unpivot_counts(apps, fields))
    assert scans(plan) == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_lender_join_broadcasts_the_directory(spark, data_dir):
    plan = plan_of(lender_jobs.attributed_applications(spark, data_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_county_join_broadcasts_the_keys(spark, data_dir):
    apps = tables.labelled(spark, data_dir, "state_abbr", "county_name")
    counties = tables.counties(spark, data_dir)
    keys = geography.county_keys(counties, tables.states(spark, data_dir))
    plan = plan_of(geography.attach_geography(apps, keys, counties))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_trends_use_one_exchange_for_all_windows(spark, data_dir):
    from lendscope.plans import recommend
    plan = plan_of(recommend.lender_trends(spark, data_dir))
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 2 and exchanges[1].startswith("applicant_id")
    assert len(re.findall(r"^\(\d+\) Window", plan, re.MULTILINE)) >= 2
    assert not any(node in plan for node in PYTHON_NODES)


def test_directory_is_one_aggregate(spark, data_dir):
    plan = plan_of(lenders.consolidate_panels(tables.panel(spark, data_dir)))
    assert scans(plan) == 1 and "Join" not in plan
