"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed into scans where possible.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.codes import COHORTS, POLICIES, STATE_AND_DC_FIPS, STATE_FIPS_TO_POSTAL


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(mapping: Mapping) -> Column:
    """A literal MapType column; Catalyst folds it into the plan."""
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


#: Every ASCII white-space character; the plain trim removes spaces only.
WHITE_SPACE = " \t\n\x0b\f\r"


def trimmed(c: str | Column) -> Column:
    """Text without surrounding white space."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def whole_number(c: str | Column, as_type: str = "double") -> Column:
    """The value of text that is all digits once trimmed, of any length; else NULL."""
    return F.when(trimmed(c).rlike(r"^[0-9]+\z"), trimmed(c).try_cast(as_type))


def digits_int(c: str | Column) -> Column:
    """Integer value of text made only of digits once surrounding blanks are
    removed ('0042' -> 42, ' 127 ' -> 127); NULL for 'NA', empty or other text."""
    t = trimmed(c)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("int"))


def padded_code(c: str | Column, width: int) -> Column:
    """Trimmed text of 1..width digits, left-padded with zeros to width; else NULL.

    Longer digit strings are rejected rather than truncated (lpad would cut
    '123' to '12')."""
    t = trimmed(c)
    return F.when(t.rlike(rf"^[0-9]{{1,{width}}}\z"), F.lpad(t, width, "0"))


def state_fips(c: str | Column = "state_code") -> Column:
    """Two-digit state FIPS from raw state text, or NULL."""
    return padded_code(c, 2)


def county_fips(c: str | Column = "county_code") -> Column:
    """Three-digit county FIPS from raw county text, or NULL."""
    return padded_code(c, 3)


def state_postal(c: str | Column = "state_code") -> Column:
    """Postal code of a raw state FIPS text; NULL when missing or unknown."""
    return F.try_element_at(literal_map(STATE_FIPS_TO_POSTAL), state_fips(c))


def is_state_or_dc(fips: str | Column) -> Column:
    """True when a padded FIPS code is one of the 50 states or DC."""
    return F.coalesce(_col(fips).isin(*STATE_AND_DC_FIPS), F.lit(False))


#: Latin letters with accents and, in the same order, those without.
_ACCENTED = [c for c in map(chr, range(0xC0, 0x250)) if unicodedata.decomposition(c) and unicodedata.normalize("NFD", c)[0] < "\x80"]
_PLAIN = [unicodedata.normalize("NFD", c)[0] for c in _ACCENTED]


def folded_name(c: str | Column) -> Column:
    """A place name without what spellings differ in: case, accents, blanks and
    punctuation, and whether a saint is written out."""
    plain = F.lower(F.translate(_col(c), "".join(_ACCENTED), "".join(_PLAIN)))
    return F.regexp_replace(F.regexp_replace(plain, r"\bsaint\b", "st"), r"[^\p{L}\p{N}]", "")


def outcome_label(policy: str, action: str | Column = "action_taken") -> Column:
    """1 for approved, 0 for denied, NULL for actions the policy drops."""
    p = POLICIES[policy]
    a = _col(action)
    return F.when(a.isin(*p["approved"]), F.lit(1)).when(a.isin(*p["denied"]), F.lit(0))


def is_decided(policy: str, action: str | Column = "action_taken") -> Column:
    p = POLICIES[policy]
    return _col(action).isin(*p["approved"], *p["denied"])


def is_approved(policy: str, action: str | Column = "action_taken") -> Column:
    return _col(action).isin(*POLICIES[policy]["approved"])


def is_denied(policy: str, action: str | Column = "action_taken") -> Column:
    return _col(action).isin(*POLICIES[policy]["denied"])


def cohort_condition(cohort: str) -> Column:
    """Row condition of a demographic cohort; NULL codes never qualify."""
    cond = F.lit(True)
    for name, allowed in COHORTS[cohort].items():
        cond = cond & F.coalesce(F.col(name).isin(*allowed), F.lit(False))
    return cond


def band_of(income: str | Column, cuts: Sequence[int | float]) -> Column:
    """Band 10, 20, ... 10*(len(cuts)+1): ten times one plus the number of cuts
    at or below the income (lower bounds inclusive). NULL income gives NULL."""
    i = _col(income)
    n_at_or_below = sum((F.when(i >= F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    return F.when(i.isNotNull(), (n_at_or_below + 1) * 10)


def rate(denied: str | Column, total: str | Column) -> Column:
    """denied / total as a double, 0.0 when total is zero."""
    return F.coalesce(F.try_divide(_col(denied).cast("double"), _col(total)), F.lit(0.0))
