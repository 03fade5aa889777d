"""Decoding code columns, filling invalid amounts and choosing a layout."""

from __future__ import annotations

import pytest

from lendscope.functions.codes import RACE_LABELS, SEX_LABELS
from lendscope.operators import clean


def test_decode_codes_defaults_missing_and_passes_unknown(spark):
    df = spark.createDataFrame([(5, 1), (None, None), (99, 3)], "applicant_race_1 int, applicant_sex int")
    out = clean.decode_codes(df, {"applicant_race_1": RACE_LABELS, "applicant_sex": SEX_LABELS}).collect()
    assert [tuple(r) for r in out] == [("White", "Male"), ("Not applicable", None),
                                       ("99", SEX_LABELS[3])]


def test_invalid_amounts_can_be_filled(spark):
    df = spark.createDataFrame([("NA", " 12 ")], "loan_amount_000s string, applicant_income_000s string")
    r = clean.clean_amounts(df, on_invalid="fill").first()
    assert (r["loan_amount_000s"], r["applicant_income_000s"]) == (-1, 12)
    assert clean.clean_amounts(df).count() == 0
    assert clean.clean_amounts(df, on_invalid="null").first()["loan_amount_000s"] is None
