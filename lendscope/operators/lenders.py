"""Lender identity: consolidating yearly panels and attaching applications.

A lender key is (respondent_id, agency_code, trimmed respondent_state). The
eleven yearly panels collapse to one row per key with one aggregate (the
latest year's name wins, ties to the greatest name), instead of a chain of
full outer joins. Applications join that directory; the directory has one
row per lender key, so the join can never add rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import state_postal, trimmed
from lendscope.sources.writers import stored

# Most rows a dimension may have and still be broadcast to every task: at
# about 100 bytes a row, some 100 MB. A yearly panel lists some thousands
# of lenders; beyond this bound the join is left to the adaptive planner
# (sort-merge with skewed partitions split), which needs no size guarantee.
BROADCAST_MAX_ROWS = 1_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` only after checking it has at most ``max_rows`` rows.

    ``bound`` is a table known to have at least as many rows as ``df`` (the
    raw panel bounds the lender directory built from it); counting a stored
    table is answered from file footers, so the check costs no pass over
    data. Without ``bound`` the check reads at most ``max_rows + 1`` rows of
    ``df``. Above the limit the plain DataFrame is returned and the adaptive
    planner chooses the join."""
    n = (bound if bound is not None else df.limit(max_rows + 1)).count()
    return F.broadcast(df) if n <= max_rows else df


# Copies of the small side in a salted join: a key holding a third of the
# large side is spread over this many tasks.
SALT_BUCKETS = 32


def skew_safe_join(big: DataFrame, small: DataFrame, on, how: str = "inner", bound: DataFrame | None = None,
                   max_rows: int = BROADCAST_MAX_ROWS, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join a large table to a smaller one without letting a hot key
    concentrate in one task.

    ``on`` is a list of shared column names or a function of (big, small)
    returning join conditions. When the small side is proven small (see
    :func:`sized_broadcast`) it is broadcast and the large side is never
    shuffled. Otherwise the join is salted: each large-side row gets a
    bucket from a hash of its columns, the small side is replicated once
    per bucket, and the join key includes the bucket, so every key,
    however hot, is split over ``salt_buckets`` tasks. Inner, left and
    anti joins keep their meaning, since each large row still meets one full
    copy of the small side."""
    n = (bound if bound is not None else small.limit(max_rows + 1)).count()
    if n <= max_rows:
        s = F.broadcast(small)
        return big.join(s, on if isinstance(on, list) else on(big, s), how)
    b = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt_buckets)).cast("int"))
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    if isinstance(on, list):
        return b.join(s, [*on, "_salt"], how).drop("_salt")
    joined = b.join(s, [*on(b, s), b["_salt"] == s["_salt"]], how)
    return joined.drop(b["_salt"]).drop(s["_salt"]) if how not in ("left_anti", "left_semi") else joined.drop("_salt")


def consolidate_panels(panel: DataFrame) -> DataFrame:
    """One row per (respondent_id, agency_code, trimmed state) with the
    trimmed name of its latest panel year (greatest name on a tie; a NULL
    name never replaces a name) and that latest year.

    ``max`` over a (year, name) struct is a partial aggregate, so repeats
    and the number of years never matter."""
    latest = F.max(F.when(F.col("respondent_name").isNotNull(),
                          F.struct(F.col("panel_year"), trimmed("respondent_name").alias("name"))))
    return (panel.withColumn("respondent_state", trimmed("respondent_state"))
                 .groupBy("respondent_id", "agency_code", "respondent_state")
                 .agg(latest.alias("_l"), F.max("panel_year").alias("latest_year"))
                 .select("respondent_id", "agency_code", "respondent_state",
                         F.col("_l.name").alias("respondent_name"), "latest_year"))


def latest_lender_rows(panel: DataFrame) -> DataFrame:
    """Per (respondent_id, agency_code), the row of the latest panel year;
    ties go to the greatest trimmed name, then the greatest trimmed state."""
    best = F.max(F.struct(F.col("panel_year"), trimmed("respondent_name").alias("name"),
                          trimmed("respondent_state").alias("state")))
    return (panel.groupBy("respondent_id", "agency_code").agg(best.alias("_b"))
                 .select("respondent_id", "agency_code", F.col("_b.name").alias("respondent_name"),
                         F.col("_b.state").alias("respondent_state"), F.col("_b.panel_year").alias("latest_year")))


def lender_names(panel: DataFrame) -> DataFrame:
    """Per (respondent_id, agency_code), the trimmed name of its latest year
    over all its keys (greatest on a tie)."""
    return latest_lender_rows(panel).select("respondent_id", "agency_code", "respondent_name")


def attach_lender(apps: DataFrame, lenders: DataFrame, match_state: bool = True,
                  bound: DataFrame | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Inner join of applications to a lender directory.

    With ``match_state`` the property state (``state_abbr``, a postal code)
    must equal the lender key's state, and ``lenders`` is the output of
    :func:`consolidate_panels`; otherwise the join is on (id, agency) and
    ``lenders`` the output of :func:`latest_lender_rows`. Either way each
    application matches at most one directory row. The directory is
    broadcast when its size is proven small (against ``bound``, the panel it
    was built from, when given); otherwise the join is salted so the hot
    lender is split over many tasks."""
    d = lenders.withColumnRenamed("respondent_state", "_lender_state")
    keys = ["respondent_id", "agency_code"]

    def cond(a: DataFrame, b: DataFrame) -> list[Column]:
        c = [a[k] == b[k] for k in keys]
        if match_state:
            c.append(a["state_abbr"] == b["_lender_state"])
        return c

    joined = skew_safe_join(apps, d, cond, "inner", bound=bound, max_rows=max_rows)
    return joined.select(apps["*"], *[d[c] for c in d.columns if c not in keys])


def attach_lender_by_id(apps: DataFrame, panel: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Every panel row (repeats included) of the application's respondent
    id, ignoring agency and state: one output row per matching panel row."""
    p = panel.select("respondent_id", "panel_year", F.col("agency_code").alias("panel_agency_code"),
                     "respondent_name")
    return skew_safe_join(apps, p, ["respondent_id"], "inner", bound=panel, max_rows=max_rows)


def unattributed_reasons(apps: DataFrame, panel: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Why each application does or does not find its lender.

    'no_state' when the property state is missing or unknown, else
    'unknown_lender' when no panel row has its (id, agency), else
    'other_state' when no lender key of that pair has its state, else
    'matched'. The panel is reduced to one row per (id, agency) holding its
    set of states (at most the number of states), so one left join decides
    every reason."""
    states = (panel.groupBy("respondent_id", "agency_code")
                   .agg(F.collect_set(trimmed("respondent_state")).alias("_states")))
    j = skew_safe_join(apps, states, ["respondent_id", "agency_code"], "left", bound=panel, max_rows=max_rows)
    reason = (F.when(F.col("state_abbr").isNull(), "no_state")
               .when(F.col("_states").isNull(), "unknown_lender")
               .when(~F.array_contains("_states", F.col("state_abbr")), "other_state")
               .otherwise("matched"))
    return j.withColumn("reason", reason).drop("_states")


def top_by_count(counts: DataFrame, k: int, order: list[Column], n_col: str = "n") -> DataFrame:
    """The ``k`` rows with the highest ``n_col``, ties by ``order``, ranked
    1..k. Spark plans this as a bounded top-k (TakeOrderedAndProject)."""
    w = Window.orderBy(F.col(n_col).desc(), *order)
    top = counts.orderBy(F.col(n_col).desc(), *order).limit(k)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def applications_with_postal_state(apps: DataFrame) -> DataFrame:
    """Adds ``state_abbr``: the postal code of the application's state."""
    return apps.withColumn("state_abbr", state_postal("state_code"))


def panel_overlap(panel: DataFrame, base_year: int = 2017) -> DataFrame:
    """Per panel year: distinct ids, those also in the base year, and the
    share that are not. The base year's distinct ids (bounded by the number
    of lenders) are joined back after de-duplicating per (year, id)."""
    ids = panel.select("panel_year", "respondent_id").distinct()
    base = ids.filter(F.col("panel_year") == base_year).select(
        "respondent_id", F.lit(True).alias("_in_base"))
    j = ids.join(sized_broadcast(base, bound=panel), "respondent_id", "left")
    return (j.groupBy("panel_year")
             .agg(F.count(F.lit(1)).alias("n_ids"), F.count_if(F.col("_in_base")).alias("shared"))
             .withColumn("change", 1 - F.col("shared") / F.col("n_ids")))


def filter_valid_parents(panel: DataFrame) -> DataFrame:
    """Rows whose parent id contains a digit run, an optional hyphen and a
    digit run anywhere (unanchored; at least two digits)."""
    return panel.filter(F.coalesce(F.col("parent_id").rlike("[0-9]+-?[0-9]+"), F.lit(False)))


LENDER_ID = r"^([0-9]{10}|[0-9]{2}-[0-9]{7})\z"


def final_holders(parents: DataFrame) -> DataFrame:
    """Where the chain of parents of each lender ends: (panel_year, respondent_id,
    holder_id) for rows (panel_year, respondent_id, parent_id), one per lender and year.

    A chain that runs into a circle ends at the circle's smallest id. Each pass doubles
    the steps taken, so chains of any length take few passes."""
    current = parents.select("panel_year", "respondent_id", F.col("parent_id").alias("at"), F.col("parent_id").alias("least"))
    steps, open_before = 1, None
    while True:
        current = stored(current, "lender_parents")
        ahead = current.select("panel_year", F.col("respondent_id").alias("at"), F.col("at").alias("next_at"), F.col("least").alias("next_least"))
        joined = current.join(ahead, ["panel_year", "at"], "left")
        still_open = joined.filter("next_at IS NOT NULL").count()
        # No chain ended in the last pass, so those left run in circles; enough steps pass through all of them.
        circling = still_open == open_before and steps >= still_open
        if not still_open or circling:
            return joined.select("panel_year", "respondent_id", F.coalesce("next_least", "at").alias("holder_id"))
        current = joined.select("panel_year", "respondent_id", F.coalesce("next_at", "at").alias("at"), F.least("least", "next_least").alias("least"))
        steps, open_before = 2 * steps, still_open


def lending_groups(panel: DataFrame, apps: DataFrame) -> DataFrame:
    """Each lender of each panel year with the institution that finally holds it, the
    lenders of that whole group and the applications they handled that year."""
    lender = ["panel_year", "respondent_id"]
    parent = trimmed("parent_id")
    named = F.when(parent.rlike(LENDER_ID) & (parent != F.col("respondent_id")), parent)
    rows = stored(panel.groupBy(*lender).agg(F.min(named).alias("parent_id")), "lender_parents")
    holders = final_holders(rows.filter("parent_id IS NOT NULL"))
    counts = apps.groupBy(F.col("as_of_year").alias("panel_year"), "respondent_id").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("panel_year", "holder_id")
    return (rows.join(holders, lender, "left").join(counts, lender, "left")
            .select(*lender, F.coalesce("holder_id", "respondent_id").alias("holder_id"), F.coalesce("n", F.lit(0)).alias("n"))
            .select(*lender, "holder_id", F.count(F.lit(1)).over(group).alias("group_lenders"), F.sum("n").over(group).alias("group_applications")))
