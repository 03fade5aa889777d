"""Geography jobs: boundary attribute export, county matching audits and
per-county application counts for the county map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import geography
from lendscope.plans.cleaning import SQL_COUNTY, SQL_STATE
from lendscope.session import run_dir
from lendscope.sources import tables
from lendscope.sources.shapefiles import read_shapefiles, shapefile_table
from lendscope.sources.writers import write_csv, write_json

COUNTY_EXPORT_SCHEMA = (
    "state_code string, county_code string, county_key string, county_name string, county_status string, "
    "county_lat double, county_lon double, county_wkt string, region string, state_abbr string, "
    "state_name string, state_lat double, state_lon double")
STATE_EXPORT_SCHEMA = ("region string, state_code string, state_abbr string, state_name string, "
                       "state_lat double, state_lon double, state_wkt string")

EXPORT_GEOGRAPHY_SQL = """
SELECT c.statefp AS state_code, c.countyfp AS county_code, c.geoid AS county_key, c.namelsad AS county_name,
       c.funcstat AS county_status, TRY_CAST(c.intptlat AS DOUBLE) AS county_lat,
       TRY_CAST(c.intptlon AS DOUBLE) AS county_lon, c.geometry AS county_wkt, s.region, s.stusps AS state_abbr,
       s.name AS state_name, TRY_CAST(s.intptlat AS DOUBLE) AS state_lat, TRY_CAST(s.intptlon AS DOUBLE) AS state_lon
FROM county_shapes c JOIN state_shapes s ON s.statefp = c.statefp
"""


def export_geography(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean state and county attributes, attach state attributes to
    counties, store both as JSON lines and return the counties as read
    back with a declared schema."""
    out_dir = out_dir or run_dir(spark, "geography")
    st = geography.clean_geography(tables.states(spark, data_dir), "state")
    co = geography.clean_geography(tables.counties(spark, data_dir), "county")
    write_json(st, f"{out_dir}/states")
    write_json(geography.join_county_state(co, st), f"{out_dir}/counties")
    return spark.read.schema(COUNTY_EXPORT_SCHEMA).json(f"{out_dir}/counties")


BOUNDARY_FIELDS = ("GEOID", "STATEFP", "COUNTYFP", "REGION", "STUSPS", "NAME", "NAMELSAD", "FUNCSTAT", "ALAND",
                   "INTPTLAT", "INTPTLON")


def decode_boundaries(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Boundary shapefiles, one folder of sets per layer, as attribute columns and
    WKT text. Each layer is stored as JSON lines; returns all as read back."""
    out_dir = out_dir or run_dir(spark, "boundaries")
    shapes = shapefile_table(read_shapefiles(spark, folder), BOUNDARY_FIELDS)
    shapes.write.partitionBy("layer").json(out_dir)
    return spark.read.schema(shapes.schema).json(out_dir).select(*shapes.columns)


def _labelled_and_keys(spark: SparkSession, data_dir: str, *columns: str):
    apps = tables.labelled(spark, data_dir, "state_abbr", "county_name", *columns)
    counties = tables.counties(spark, data_dir)
    keys = geography.county_keys(counties, tables.states(spark, data_dir))
    return apps, keys, counties


COUNTY_MATCH_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT record_id, state_abbr, county_name FROM labelled_applications),
k AS (SELECT c.namelsad AS county_name, s.stusps AS state_abbr, c.geoid AS county_key
      FROM county_shapes c JOIN state_shapes s ON s.statefp = c.statefp),
g AS (SELECT state_abbr, county_name, count(*)::BIGINT AS n FROM d GROUP BY ALL)
SELECT g.state_abbr, g.county_name, k.county_key IS NOT NULL AS matched, k.county_key, g.n
FROM g LEFT JOIN k ON k.county_name = g.county_name AND k.state_abbr = g.state_abbr
"""


def county_match_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Match labelled applications to counties by exact name and state.

    Writes the matched applications with county attributes as JSON lines
    and the unmatched counts per state name and county name as CSV; returns
    the per-(state, county name) audit."""
    out_dir = out_dir or run_dir(spark, "county_match")
    apps, keys, bound = _labelled_and_keys(spark, data_dir, "as_of_year", "state_name")
    # Read and made distinct once; the three results come from the stored rows.
    apps.write.parquet(f"{out_dir}/applications")
    apps = spark.read.parquet(f"{out_dir}/applications")
    counties = geography.join_county_state(
        geography.clean_geography(tables.counties(spark, data_dir), "county"),
        geography.clean_geography(tables.states(spark, data_dir), "state"), with_wkt=False)
    matched = geography.attach_geography(apps, keys, bound).join(
        F.broadcast(counties.drop("county_name", "state_abbr", "state_name")), "county_key")
    write_json(matched, f"{out_dir}/matched")
    unmatched = (geography.unmatched_geography(apps, keys, bound)
                 .groupBy("state_name", "county_name").agg(F.count(F.lit(1)).alias("n")))
    write_csv(unmatched, f"{out_dir}/unmatched")
    return geography.match_audit(apps, keys, bound)


UNMATCHED_GEOGRAPHY_SQL = """
WITH d AS (SELECT DISTINCT record_id, as_of_year, state_name, state_abbr, county_name FROM labelled_applications),
k AS (SELECT c.namelsad AS county_name, s.stusps AS state_abbr
      FROM county_shapes c JOIN state_shapes s ON s.statefp = c.statefp)
SELECT * FROM d WHERE NOT EXISTS (
  SELECT 1 FROM k WHERE k.county_name = d.county_name AND k.state_abbr = d.state_abbr)
"""


def unmatched_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applications that match no county by name and state."""
    apps, keys, bound = _labelled_and_keys(spark, data_dir, "as_of_year", "state_name")
    return geography.unmatched_geography(apps, keys, bound).select(
        "record_id", "as_of_year", "state_name", "state_abbr", "county_name")


SQL_FOLDED = """regexp_replace(regexp_replace(strip_accents(lower({c})), '\\bsaint\\b', 'st', 'g'), '[^a-z0-9]', '', 'g')"""

RECOVER_COUNTY_MATCHES_SQL = f"""
WITH k AS (SELECT c.namelsad AS county_name, {SQL_FOLDED.format(c='c.namelsad')} AS name, s.stusps AS state_abbr, c.geoid
           FROM county_shapes c JOIN state_shapes s ON s.statefp = c.statefp),
lost AS (SELECT DISTINCT record_id, state_abbr, county_name FROM labelled_applications d
         WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.county_name = d.county_name AND k.state_abbr = d.state_abbr)),
p AS (SELECT DISTINCT state_abbr, county_name, coalesce({SQL_FOLDED.format(c='county_name')}, '') AS name FROM lost),
m AS (SELECT p.*,
        (SELECT list(geoid) FROM k WHERE k.state_abbr = p.state_abbr AND k.name = p.name) AS same,
        (SELECT list(geoid) FROM k WHERE k.state_abbr = p.state_abbr AND levenshtein(k.name, p.name) <= 1) AS near,
        (SELECT list(geoid) FROM k WHERE k.name = p.name) AS anywhere FROM p),
r AS (SELECT *, CASE WHEN name = '' THEN 'no_name' WHEN len(same) = 1 THEN 'spelling' WHEN len(near) = 1 THEN 'letter'
                     WHEN state_abbr IS NULL AND len(anywhere) = 1 THEN 'no_state' ELSE 'unmatched' END AS method FROM m)
SELECT lost.*, method, CASE method WHEN 'spelling' THEN same[1] WHEN 'letter' THEN near[1] WHEN 'no_state' THEN anywhere[1]
                       END AS county_key
FROM lost JOIN r ON r.state_abbr IS NOT DISTINCT FROM lost.state_abbr AND r.county_name IS NOT DISTINCT FROM lost.county_name
"""


def recover_county_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applications that the exact county match loses, with the county that their
    names still point to and how it was found."""
    return geography.recover_counties(*_labelled_and_keys(spark, data_dir))


SQL_COUNTY_COUNTS = f"""
  SELECT c.geoid AS county_key, c.namelsad AS county_name, count(d.record_id)::BIGINT AS n
  FROM county_shapes c LEFT JOIN (
    SELECT DISTINCT record_id, ({SQL_STATE.format(c='state_code')}) || ({SQL_COUNTY.format(c='county_code')}) AS k
    FROM loan_applications) d ON d.k = c.geoid
  GROUP BY c.geoid, c.namelsad"""

APPLICATIONS_PER_COUNTY_SQL = SQL_COUNTY_COUNTS


def applications_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per five-digit county key, counties with none included."""
    apps = tables.applications(spark, data_dir, "state_code", "county_code")
    return geography.applications_per_county(apps, tables.counties(spark, data_dir))


COUNTY_SURROUNDINGS_SQL = f"""
WITH d AS (SELECT DISTINCT record_id, action_taken, ({SQL_STATE.format(c='state_code')}) || ({SQL_COUNTY.format(c='county_code')}) AS k
           FROM loan_applications WHERE action_taken IN (1, 2, 3)),
c AS (SELECT DISTINCT geoid, namelsad, radians(TRY_CAST(intptlat AS DOUBLE)) AS lat, radians(TRY_CAST(intptlon AS DOUBLE)) AS lon
      FROM county_shapes),
n AS (SELECT geoid, namelsad, lat, lon, count(*)::BIGINT AS total, (count(*) FILTER (WHERE action_taken = 3))::BIGINT AS denied
      FROM c JOIN d ON d.k = c.geoid GROUP BY ALL),
s AS (SELECT a.geoid, a.namelsad, a.total, a.denied, count(b.geoid)::BIGINT AS n_nearby,
             coalesce(sum(b.total), 0)::BIGINT AS nearby_total, coalesce(sum(b.denied), 0)::BIGINT AS nearby_denied
      FROM n a LEFT JOIN n b ON a.geoid <> b.geoid AND 2 * 6371.0 * asin(sqrt(
        pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))) <= 100
      GROUP BY ALL),
v AS (SELECT *, (denied + nearby_denied) / (total + nearby_total) AS p, nearby_denied / nullif(nearby_total, 0) AS nearby_rate FROM s)
SELECT geoid AS county_key, namelsad AS county_name, total, denied, denied / total AS denial_rate, n_nearby, nearby_total,
       nearby_rate AS nearby_denial_rate, CASE WHEN nearby_total > 0 AND p > 0 AND p < 1 THEN
         round((denied / total - nearby_rate) / sqrt(p * (1 - p) * (1 / total + 1 / nearby_total)), 4) END AS z
FROM v
"""


def county_surroundings(spark: SparkSession, data_dir: str, km: float = 100) -> DataFrame:
    """Each county's denial rate beside that of the counties around it, to find places
    that stand out from their region."""
    apps = tables.applications(spark, data_dir, "state_code", "county_code", "action_taken")
    return geography.county_surroundings(apps, tables.counties(spark, data_dir), km)


COUNTY_CODE_FORMS_SQL = f"""
WITH d AS (SELECT DISTINCT record_id, as_of_year, state_code, county_code FROM loan_applications),
f AS (SELECT as_of_year,
             CASE WHEN county_code IS NULL OR trim(county_code) IN ('', 'NA') THEN 'missing'
                  WHEN regexp_full_match(trim(county_code), '[0-9]{{3}}') THEN 'padded'
                  WHEN regexp_full_match(trim(county_code), '[0-9]{{1,2}}') THEN 'unpadded'
                  ELSE 'other' END AS code_form,
             ({SQL_STATE.format(c='state_code')}) || ({SQL_COUNTY.format(c='county_code')}) AS k
      FROM d)
SELECT as_of_year, code_form, k IN (SELECT geoid FROM county_shapes) AND k IS NOT NULL AS in_geography,
       count(*)::BIGINT AS n
FROM f GROUP BY ALL
"""


def county_code_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, applications by the form of their raw county code
    (padded, unpadded, missing, other) and whether their five-digit county
    key exists in the geography: the size of the county-join loss, found
    before matching. Keys are checked against the (bounded) county list."""
    apps = tables.applications(spark, data_dir, "as_of_year", "state_code", "county_code")
    return geography.county_code_forms(apps, tables.counties(spark, data_dir))


COUNTY_COUNTS_SQL = """
SELECT 'state' AS level, s.name AS group_name, count(*)::BIGINT AS n
FROM county_shapes c JOIN state_shapes s USING (statefp) GROUP BY s.name
UNION ALL
SELECT 'region', s.region, count(*) FROM county_shapes c JOIN state_shapes s USING (statefp) GROUP BY s.region
"""


def county_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties per state name and per census region."""
    return geography.county_counts(tables.counties(spark, data_dir), tables.states(spark, data_dir))


COUNTY_HISTOGRAM_SQL = f"""
WITH c AS ({SQL_COUNTY_COUNTS}),
s AS (SELECT min(n) AS lo, max(n) AS hi, (max(n) - min(n))::DOUBLE / 50 AS w FROM c),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE least(floor((c.n - s.lo) / s.w)::INTEGER + 1, 50) END AS bin,
             s.lo, s.w FROM c, s)
SELECT bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper, count(*)::BIGINT AS n
FROM b GROUP BY bin, lo, w
"""


def county_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width classes of per-county application counts (map legend)."""
    return geography.county_histogram(applications_per_county(spark, data_dir), bins)


COUNTY_MAP_CLASSES_SQL = f"""
WITH c AS ({SQL_COUNTY_COUNTS}),
s AS (SELECT max(n) AS hi, greatest((max(n) - min(n)) // 20, 1) AS w FROM c),
l AS (SELECT unnest(range(50, greatest(hi, 50), w)) AS x FROM s)
SELECT county_key, n, (SELECT count(*) FROM l WHERE x <= n)::INTEGER AS map_class,
       (SELECT max(x) FROM l WHERE x <= n) AS lower, (SELECT min(x) FROM l WHERE x > n) AS upper
FROM c
"""


def county_map_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The colour class of every county on the map of applications."""
    return geography.county_map_classes(applications_per_county(spark, data_dir))
