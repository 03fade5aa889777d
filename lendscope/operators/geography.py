"""Census geography: cleaning boundary attributes and matching applications
to counties.

The county table is bounded (about 3,200 counties; it does not grow with
the applications), so it is broadcast after a size check (with a salted
join as the fallback). Where only counts
are needed, applications are aggregated per (state, county name) or per
county key before the join, so the join sees one row per group rather than
one per application.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import county_fips, folded_name, state_fips, trimmed
from lendscope.operators.lenders import skew_safe_join
from lendscope.operators.rates import denial_rate

STATE_RENAMES = {"region": "region", "statefp": "state_code", "stusps": "state_abbr", "name": "state_name",
                 "intptlat": "state_lat", "intptlon": "state_lon", "geometry": "state_wkt"}
COUNTY_RENAMES = {"statefp": "state_code", "countyfp": "county_code", "geoid": "county_key",
                  "namelsad": "county_name", "funcstat": "county_status", "intptlat": "county_lat",
                  "intptlon": "county_lon", "geometry": "county_wkt"}
COORDINATES = ("state_lat", "state_lon", "county_lat", "county_lon")
EARTH_RADIUS_KM = 6371.0


def clean_geography(df: DataFrame, level: str) -> DataFrame:
    """Select and rename the state or county attributes; internal points
    become doubles ('+37.1234567', '-092.1234567' keep their sign)."""
    renames = STATE_RENAMES if level == "state" else COUNTY_RENAMES
    cols = []
    for src, dst in renames.items():
        c = F.col(src)
        cols.append((c.try_cast("double") if dst in COORDINATES else c).alias(dst))
    return df.select(*cols)


def join_county_state(counties: DataFrame, states: DataFrame, with_wkt: bool = True) -> DataFrame:
    """Counties with their state's region, postal code, name and point."""
    s = states.select("state_code", "region", "state_abbr", "state_name", "state_lat", "state_lon")
    c = counties if with_wkt else counties.drop("county_wkt")
    return c.join(F.broadcast(s), "state_code", "inner")


def county_keys(counties: DataFrame, states: DataFrame) -> DataFrame:
    """(county_name, state_abbr, county_key) of every county: the match keys
    of the name join."""
    s = states.select(F.col("statefp"), F.col("stusps").alias("state_abbr"))
    return (counties.select("statefp", F.col("namelsad").alias("county_name"), F.col("geoid").alias("county_key"))
                    .join(F.broadcast(s), "statefp").drop("statefp"))


def _name_match(apps: DataFrame, keys: DataFrame) -> list[Column]:
    return [apps["county_name"] == keys["county_name"], apps["state_abbr"] == keys["state_abbr"]]


def attach_geography(apps: DataFrame, keys: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Applications matched to a county by exact name and state (case,
    blanks and accents count; NULL never matches), with its county key."""
    return skew_safe_join(apps, keys, _name_match, "inner", bound=bound).select(apps["*"], keys["county_key"])


def unmatched_geography(apps: DataFrame, keys: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Applications that :func:`attach_geography` loses; the two partition
    their input."""
    return skew_safe_join(apps, keys, _name_match, "left_anti", bound=bound)


def recover_counties(apps: DataFrame, keys: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Counties of applications that match none exactly: (record_id, state_abbr,
    county_name, method, county_key).

    ``method`` is the first rule that finds a single county: ``spelling`` (the same
    folded name in the state), ``letter`` (one within one edit of it in the state) or
    ``no_state`` (the same folded name in the whole country, for a missing state).
    ``no_name`` and ``unmatched`` find none: a name that fits several counties stays open.
    Every distinct pair of names is resolved once, against the counties of its state."""
    lost = unmatched_geography(apps.select("record_id", "state_abbr", "county_name"), keys, bound)
    named = keys.select("state_abbr", folded_name("county_name").alias("name"), "county_key")
    # A state has some 250 counties at most.
    of_state = named.groupBy("state_abbr").agg(F.collect_list(F.struct("name", "county_key")).alias("counties"))
    of_country = named.groupBy(F.col("name").alias("folded")).agg(F.collect_list("county_key").alias("anywhere"))
    pairs = lost.select("state_abbr", "county_name").distinct().withColumn("folded", F.coalesce(folded_name("county_name"), F.lit("")))
    near = skew_safe_join(skew_safe_join(pairs, of_state, ["state_abbr"], "left", bound=bound), of_country, ["folded"], "left", bound=bound)
    same = F.filter("counties", lambda c: c["name"] == F.col("folded"))
    close = F.filter("counties", lambda c: F.levenshtein(c["name"], F.col("folded"), 1) >= 0)
    method = (F.when(F.col("folded") == "", "no_name").when(F.size(same) == 1, "spelling").when(F.size(close) == 1, "letter")
              .when(F.col("state_abbr").isNull() & (F.size("anywhere") == 1), "no_state").otherwise("unmatched"))
    resolved = near.select("state_abbr", "county_name", method.alias("method"), F.when(method == "spelling", same[0]["county_key"])
                           .when(method == "letter", close[0]["county_key"]).when(method == "no_state", F.col("anywhere")[0])
                           .alias("county_key"))
    found = skew_safe_join(lost, resolved, lambda a, b: [a[c].eqNullSafe(b[c]) for c in ("state_abbr", "county_name")])
    return found.select(lost["*"], "method", "county_key")


def match_audit(apps: DataFrame, keys: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Records per (state, county name) with whether the pair matches a
    county and, if so, its key. Counting first makes the join see one row
    per distinct pair."""
    groups = apps.groupBy("state_abbr", "county_name").agg(F.count(F.lit(1)).alias("n"))
    j = skew_safe_join(groups, keys, _name_match, "left", bound=bound)
    return j.select(groups["state_abbr"], groups["county_name"], keys["county_key"].isNotNull().alias("matched"),
                    keys["county_key"], groups["n"])


def application_county_key(state: str = "state_code", county: str = "county_code") -> Column:
    """Five-digit county key of raw state and county text; NULL when either
    part is missing or not digits."""
    return F.concat(state_fips(state), county_fips(county))


def applications_per_county(apps: DataFrame, counties: DataFrame) -> DataFrame:
    """Applications per county key, every county listed (0 when none).
    Applications are counted per key first; the county list is joined to
    the (bounded) counts."""
    counts = (apps.select(application_county_key().alias("county_key")).filter("county_key IS NOT NULL")
                  .groupBy("county_key").agg(F.count(F.lit(1)).alias("n")))
    c = counties.select(F.col("geoid").alias("county_key"), F.col("namelsad").alias("county_name"))
    return (c.join(counts, "county_key", "left")
             .select("county_key", "county_name", F.coalesce("n", F.lit(0)).alias("n")))


def county_code_forms(apps: DataFrame, counties: DataFrame) -> DataFrame:
    """Applications per (year, raw county code form, key known to the
    geography). Rows are first counted per (year, form, key), then the
    bounded county list is joined to those groups."""
    raw = trimmed(F.col("county_code"))
    form = (F.when(F.col("county_code").isNull() | raw.isin("", "NA"), "missing")
             .when(raw.rlike(r"^[0-9]{3}\z"), "padded")
             .when(raw.rlike(r"^[0-9]{1,2}\z"), "unpadded")
             .otherwise("other"))
    groups = (apps.select("as_of_year", form.alias("code_form"), application_county_key().alias("county_key"))
                  .groupBy("as_of_year", "code_form", "county_key").agg(F.count(F.lit(1)).alias("n")))
    keys = counties.select(F.col("geoid").alias("county_key"), F.lit(True).alias("_known"))
    j = skew_safe_join(groups, keys, ["county_key"], "left", bound=counties)
    return (j.groupBy("as_of_year", "code_form", F.coalesce("_known", F.lit(False)).alias("in_geography"))
             .agg(F.sum("n").alias("n")))


def nearby_points(points: DataFrame, km: float) -> DataFrame:
    """Pairs (key, other) of the points (key, lat, lon), in degrees, that lie at most
    ``km`` apart on the globe; both orders, no point with itself.

    Points become places in space, in cubes as wide as the distance. Only points of
    the same and of adjoining cubes meet, at the poles and the date line too. Points
    without coordinates are near none."""
    lat, lon = F.radians("lat"), F.radians("lon")
    placed = points.select("key", *[(EARTH_RADIUS_KM * c).alias(a) for a, c in (
        ("x", F.cos(lat) * F.cos(lon)), ("y", F.cos(lat) * F.sin(lon)), ("z", F.sin(lat)))]).dropna()
    cells = [F.floor(F.col(a) / km).alias(f"c{a}") for a in "xyz"]
    own = placed.select("key", "x", "y", "z", *cells)
    around = own
    for a in "xyz":
        around = around.withColumn(f"c{a}", F.explode(F.array(*[F.col(f"c{a}") + i for i in (-1, 0, 1)])))
    others = own.select("cx", "cy", "cz", F.col("key").alias("other"), *[F.col(a).alias(f"o{a}") for a in "xyz"])
    straight = F.sqrt(sum(((F.col(a) - F.col(f"o{a}")) ** 2 for a in "xyz"), F.lit(0.0)))
    along = 2 * EARTH_RADIUS_KM * F.asin(F.least(straight / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    return around.join(others, ["cx", "cy", "cz"]).where((F.col("key") != F.col("other")) & (along <= km)).select("key", "other")


def county_surroundings(apps: DataFrame, counties: DataFrame, km: float) -> DataFrame:
    """Denials of every county with decided applications, beside those of all
    counties whose internal points lie within ``km`` of its own.

    ``z`` tells how surely the two rates differ (two-proportion test); it is NULL
    without applications nearby or if all have the same outcome. Applications are
    counted per county first, so the distances only concern counties."""
    counts = denial_rate(apps.withColumn("county_key", application_county_key()).where("county_key IS NOT NULL"), ["county_key"])
    points = counties.select(F.col("geoid").alias("key"), F.col("intptlat").try_cast("double").alias("lat"),
                             F.col("intptlon").try_cast("double").alias("lon")).distinct()
    near = nearby_points(points, km).join(counts, F.col("other") == F.col("county_key")).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_nearby"), F.sum("total").alias("nearby_total"), F.sum("denied").alias("nearby_denied"))
    named = counties.select(F.col("geoid").alias("county_key"), F.col("namelsad").alias("county_name")).distinct()
    both = named.join(counts, "county_key").join(near.withColumnRenamed("key", "county_key"), "county_key", "left").fillna(
        0, ["n_nearby", "nearby_total", "nearby_denied"]).withColumn(
        "nearby_denial_rate", F.try_divide("nearby_denied", "nearby_total"))
    pooled = (F.col("denied") + F.col("nearby_denied")) / (F.col("total") + F.col("nearby_total"))
    variance = F.when(F.col("nearby_total") > 0, pooled * (1 - pooled) * (1 / F.col("total") + 1 / F.col("nearby_total")))
    z = F.when(variance > 0, F.round((F.col("denial_rate") - F.col("nearby_denial_rate")) / F.sqrt(variance), 4))
    return both.select("county_key", "county_name", "total", "denied", "denial_rate", "n_nearby", "nearby_total",
                       "nearby_denial_rate", z.alias("z"))


def county_counts(counties: DataFrame, states: DataFrame) -> DataFrame:
    """Counties per state name and per census region, from one aggregate."""
    j = counties.select("statefp").join(F.broadcast(states.select("statefp", "name", "region")), "statefp")
    agg = j.groupingSets([[F.col("name")], [F.col("region")]], "name", "region").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid"))
    return agg.select(F.when(F.col("_gid") == 1, "state").otherwise("region").alias("level"),
                      F.when(F.col("_gid") == 1, F.col("name")).otherwise(F.col("region")).alias("group_name"),
                      "n")


def county_map_classes(per_county: DataFrame, start: int = 50, steps: int = 20) -> DataFrame:
    """The map legend class of every county in (county_key, n).

    Class limits begin at ``start`` and lie floor((max - min) / steps) apart (at
    least 1), as long as they are below the largest count. ``map_class`` is the
    number of limits at or below n; ``lower`` and ``upper`` are the limits around
    n, NULL where there is none."""
    every = Window.partitionBy()
    limits = per_county.select(
        "county_key", "n", F.greatest(F.floor((F.max("n").over(every) - F.min("n").over(every)) / steps), F.lit(1)).alias("w"),
        F.max("n").over(every).alias("most")).withColumn(
        "limits", F.greatest(F.ceil((F.col("most") - start) / F.col("w")), F.lit(0)))
    reached = F.greatest(F.floor((F.col("n") - start) / F.col("w")) + 1, F.lit(0))
    at = F.col("map_class")
    return limits.withColumn("map_class", F.least(reached, F.col("limits")).cast("int")).select(
        "county_key", "n", "map_class", F.when(at > 0, start + (at - 1) * F.col("w")).alias("lower"),
        F.when(at < F.col("limits"), start + at * F.col("w")).alias("upper"))


def county_histogram(county_counts_df: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width classes of per-county counts between their minimum and
    maximum; the maximum is clamped into the last class, and equal counts
    all fall in class 1. The minimum and maximum come from an un-partitioned
    window over the per-county rows, bounded by the number of counties."""
    allw = Window.partitionBy()
    lo, hi = F.min("n").over(allw), F.max("n").over(allw)
    w = (F.col("_hi") - F.col("_lo")).cast("double") / bins
    raw_bin = (F.floor((F.col("n") - F.col("_lo")) / F.col("_w")) + 1).cast("int")
    binned = (county_counts_df.select("n").withColumn("_lo", lo).withColumn("_hi", hi).withColumn("_w", w)
              .withColumn("bin", F.when(F.col("_hi") == F.col("_lo"), F.lit(1))
                          .otherwise(F.least(raw_bin, F.lit(bins)))))
    return (binned.groupBy("bin", "_lo", "_w").agg(F.count(F.lit(1)).alias("n"))
                  .select("bin", (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
                          (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"), "n"))
