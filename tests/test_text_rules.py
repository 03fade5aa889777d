"""The dirty-text rules on generated strings, against a plain statement of
each rule."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from lendscope.functions.codes import STATE_FIPS_TO_POSTAL
from lendscope.functions.columns import band_of, digits_int, padded_code, state_postal

texts = st.lists(st.one_of(
    st.none(),
    st.text(alphabet=" 0123456789NAx-.", max_size=6),
    st.integers(0, 3_000_000_000).map(str)), min_size=1, max_size=30)


def expected_int(v):
    if v is None:
        return None
    t = v.strip(" ")
    if not t or not t.isdigit():
        return None
    n = int(t)
    return n if n < 2 ** 31 else None


def expected_padded(v, width):
    if v is None:
        return None
    t = v.strip(" ")
    return t.rjust(width, "0") if t.isdigit() and 1 <= len(t) <= width else None


@settings(max_examples=15, deadline=None)
@given(values=texts)
def test_text_rules_match_their_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(digits_int("v").alias("i"), padded_code("v", 2).alias("s"), padded_code("v", 3).alias("c"),
                    state_postal("v").alias("p")).collect()
    for v, r in zip(values, out):
        assert r["i"] == expected_int(v)
        assert r["s"] == expected_padded(v, 2)
        assert r["c"] == expected_padded(v, 3)
        assert r["p"] == STATE_FIPS_TO_POSTAL.get(expected_padded(v, 2))


@settings(max_examples=10, deadline=None)
@given(incomes=st.lists(st.one_of(st.none(), st.integers(0, 400)), min_size=1, max_size=40),
       cuts=st.lists(st.integers(1, 300), min_size=1, max_size=9).map(sorted))
def test_band_counts_cuts_at_or_below(spark, incomes, cuts):
    df = spark.createDataFrame([(i,) for i in incomes], "income int")
    got = [r[0] for r in df.select(band_of("income", cuts)).collect()]
    assert got == [None if i is None else 10 * (1 + sum(c <= i for c in cuts)) for i in incomes]


def test_all_white_space_is_trimmed_and_none_returned(spark):
    from lendscope.functions.columns import digits_int, state_fips

    df = spark.createDataFrame([("\t42",), ("6\n",), (" \r\n7 ",), ("4 2",), ("4\n2",)], "v string")
    got = [tuple(r) for r in df.select(digits_int("v"), state_fips("v")).collect()]
    assert got == [(42, "42"), (6, "06"), (7, "07"), (None, None), (None, None)]
