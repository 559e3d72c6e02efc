"""Building the published crime table from the two raw feeds.

Every job here takes the session and a folder holding the raw tables
(``street_reports``, ``outcome_reports``; see :mod:`incident_analytics.sources.tables`).
The export steps are:

1. check that both feeds carry their required columns, naming any missing one;
2. type the street rows (district from the file name, coordinates as doubles);
3. pair each crime with every outcome of the same id and apply the outcome;
4. fill missing strings with ``'None'``;
5. write the table, replacing earlier output, and return it as read back.

The whole export is one lazy plan and one write job: a re-run, or a run restarted
after a stop, rewrites the same table from the same inputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.functions.columns import district_from_path
from incident_analytics.operators.schema_check import conforms, require
from incident_analytics.operators.reconcile import apply_outcomes, fill_missing, pair_outcomes
from incident_analytics.sources import tables
from incident_analytics.sources.feeds import (
    OUTCOME_COLUMNS,
    OUTCOME_REQUIRED,
    RECORD_COLUMNS,
    STREET_COLUMNS,
    STREET_REQUIRED,
    read_outcomes_csv,
    read_street_csv,
    scan_feed,
    to_incidents,
    to_outcomes,
)


def build_export(street: DataFrame, outcomes: DataFrame, keep: str = "all") -> DataFrame:
    """The published rows from raw street and outcome rows (lazy, nothing written)."""
    require(street, STREET_REQUIRED, label="street feed")
    require(outcomes, OUTCOME_REQUIRED, label="outcome feed")
    incidents = to_incidents(street)
    typed_outcomes = to_outcomes(outcomes, keep_month=(keep == "latest"))
    return fill_missing(apply_outcomes(incidents, typed_outcomes, keep=keep)).select(*RECORD_COLUMNS)


def export(
    spark: SparkSession,
    street: DataFrame,
    outcomes: DataFrame,
    out: str,
    inputs: list[str],
    format: str = "parquet",
    keep: str = "all",
) -> DataFrame:
    """Build, write to ``out`` (replacing it) and read back the published table.

    ``inputs`` are the locations the feeds were read from; an ``out`` that is,
    lies in, or contains one of them is refused before anything is written.
    """
    tables.check_output_location(out, inputs)
    rows = build_export(street, outcomes, keep=keep)
    tables.write_table(rows, out, format=format)
    return tables.read_table(spark, out, format=format, alphabetical=(format == "json"))


def export_tables(
    spark: SparkSession, tables_dir: str, out: str | None = None, format: str = "parquet", keep: str = "all"
) -> DataFrame:
    """Export the raw tables in ``tables_dir``; ``out`` defaults to a folder under the shared folder."""
    job = {"all": "export", "latest": "export_latest"}.get(keep, keep) + ("_json" if format == "json" else "")
    out = out or tables.job_dir(spark, job, tables_dir)
    street = tables.read_street_table(spark, tables_dir)
    outcomes = tables.read_outcome_table(spark, tables_dir)
    return export(spark, street, outcomes, out, [tables_dir], format=format, keep=keep)


def export_csv_feeds(
    spark: SparkSession, root: str, out: str | None = None, format: str = "parquet", keep: str = "all", set_aside: str | None = None
) -> DataFrame:
    """Export straight from a download root of monthly CSV files, each bound by its own header.

    A file without a required column fails the export, unless ``set_aside`` names a folder: such files then
    take no part in it, and go there as three tables that replace earlier ones. ``files`` has one row per file
    with the columns it lacks and its number of rows, ``street`` and ``outcomes`` have the rows.
    """
    out = out or f"{root.rstrip('/')}-published"
    if set_aside is None:
        return export(
            spark, read_street_csv(spark, root), read_outcomes_csv(spark, root), out, [root], format=format, keep=keep
        )
    for place in (out, set_aside):
        tables.check_output_location(place, [root])
    tables.check_output_location(set_aside, [out])
    # The files are parsed once; good and bad rows are then read from this copy.
    landing = f"{tables.shared_dir(spark)}/incident_analytics/landing-{uuid.uuid4().hex}"
    good, reports = [], []
    for kind, columns in (("street", STREET_COLUMNS), ("outcomes", OUTCOME_COLUMNS)):
        scanned = scan_feed(spark, root, kind, strict=False)
        scanned.write.parquet(f"{landing}/{kind}")
        rows = spark.read.schema(scanned.schema).parquet(f"{landing}/{kind}")
        good.append(rows.where("missing is null").select(*columns))
        bad = rows.where("missing is not null")
        tables.write_table(bad.where("not is_header").select(*columns, "missing"), f"{set_aside.rstrip('/')}/{kind}")
        reports.append(
            bad.groupBy("source_file", F.lit(kind).alias("kind"), "missing").agg(F.count_if(~F.col("is_header")).alias("rows"))
        )
    tables.write_table(reports[0].unionByName(reports[1]), f"{set_aside.rstrip('/')}/files")
    published = export(spark, *good, out, [root], format=format, keep=keep)
    fs, path = tables.filesystem(spark, landing)
    fs.delete(path, True)
    return published


# --------------------------------------------------------------------------- named jobs

def export_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published crime table as Parquet: every matching outcome applied, NULL strings 'None'."""
    return export_tables(spark, tables_dir)


def export_incidents_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same rows written as JSON Lines and read back with a declared schema.

    Columns come back in alphabetical order, as JSON readers list them.
    """
    return export_tables(spark, tables_dir, format="json")


def export_incidents_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export where each crime takes only its latest outcome, so rows equal street rows."""
    return export_tables(spark, tables_dir, keep="latest")


def read_street_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The street feed as typed crime records, after checking its required columns."""
    return to_incidents(tables.read_street_table(spark, tables_dir))


def read_outcome_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome feed as ``(crimeId, outcomeType)`` records, after checking its columns."""
    return to_outcomes(tables.read_outcome_table(spark, tables_dir))


def district_from_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each street row's source file and the district its name carries."""
    street = tables.read_street_table(spark, tables_dir)
    return street.select("source_file", district_from_path("source_file").alias("districtName"))


def outcome_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crime paired with each of its outcomes (or with none), before override or filling."""
    incidents = to_incidents(tables.read_street_table(spark, tables_dir))
    outcomes = to_outcomes(tables.read_outcome_table(spark, tables_dir))
    return pair_outcomes(incidents, outcomes)


def schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each raw feed table has its required columns, by exact name only.

    Types are not compared: this is the check the export runs before anything else.
    """
    street = tables.read_street_table(spark, tables_dir)
    outcomes = tables.read_outcome_table(spark, tables_dir)
    rows = [
        (tables.STREET_TABLE, conforms(street, STREET_REQUIRED)),
        (tables.OUTCOME_TABLE, conforms(outcomes, OUTCOME_REQUIRED)),
    ]
    return spark.createDataFrame(rows, "table_name string, conforms boolean")


def outcome_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crime records after each matching outcome replaced ``lastOutcome``, before any filling."""
    incidents = to_incidents(tables.read_street_table(spark, tables_dir))
    outcomes = to_outcomes(tables.read_outcome_table(spark, tables_dir))
    return apply_outcomes(incidents, outcomes)


def fill_null_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed street records with missing strings written as 'None' (coordinates stay NULL)."""
    return fill_missing(to_incidents(tables.read_street_table(spark, tables_dir)))


def schema_check_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each raw feed table has its required columns as text, types compared too.

    The check reads only table metadata; the answer is built as a two-row table.
    """
    street = tables.read_street_table(spark, tables_dir)
    outcomes = tables.read_outcome_table(spark, tables_dir)
    rows = [
        (tables.STREET_TABLE, conforms(street, STREET_REQUIRED, check_types=True)),
        (tables.OUTCOME_TABLE, conforms(outcomes, OUTCOME_REQUIRED, check_types=True)),
    ]
    return spark.createDataFrame(rows, "table_name string, conforms boolean")


def records_vs_export_counts(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Rows per district the export would produce, without building the rows.

    A street row with k matching outcome rows yields max(1, k) rows, so the count is
    a sum over crime ids of street rows x matching outcome rows. Both sides are
    reduced to one row per id first, which also keeps a heavily shared id cheap.
    """
    street_ids = street.groupBy(
        F.col("crime_id").alias("id"), district_from_path("source_file").alias("districtName")
    ).agg(F.count(F.lit(1)).alias("street_rows"))
    outcome_ids = (
        outcomes.where(F.col("crime_id").isNotNull())
        .groupBy(F.col("crime_id").alias("oid"))
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    joined = street_ids.join(outcome_ids, street_ids["id"] == outcome_ids["oid"], "left")
    return joined.groupBy("districtName").agg(
        F.sum(F.col("street_rows") * F.coalesce(F.col("matches"), F.lit(1))).alias("fresh")
    )


def records_vs_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows per district against the rows a fresh export of the feeds would give."""
    street = require(tables.read_street_table(spark, tables_dir), STREET_REQUIRED, label="street feed")
    outcomes = require(tables.read_outcome_table(spark, tables_dir), OUTCOME_REQUIRED, label="outcome feed")
    fresh = records_vs_export_counts(street, outcomes)
    published = (
        tables.read_records_table(spark, tables_dir).groupBy("districtName").agg(F.count(F.lit(1)).alias("published"))
    )
    both = published.join(fresh, "districtName", "full_outer")
    return both.select(
        "districtName",
        F.coalesce("published", F.lit(0)).alias("published"),
        F.coalesce("fresh", F.lit(0)).cast("long").alias("fresh"),
        (F.coalesce("fresh", F.lit(0)) - F.coalesce("published", F.lit(0))).cast("long").alias("difference"),
    )


# --------------------------------------------------------------------------- reference SQL
# The same results stated in plain SQL over the raw tables, used by the tests to
# check the Spark plans against an independent engine.

DISTRICT_SQL = r"regexp_extract(regexp_extract(source_file, '[^/]*$'), '^[0-9]{4}-[0-9]{2}-(.*)-street\.csv$', 1)"

READ_STREET_FEED_SQL = f"""
SELECT crime_id AS crimeId, {DISTRICT_SQL} AS districtName,
       CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
       crime_type AS crimeType, last_outcome_category AS lastOutcome
FROM street_reports
"""

READ_OUTCOME_FEED_SQL = "SELECT crime_id AS crimeId, outcome_type AS outcomeType FROM outcome_reports"

DISTRICT_FROM_FILENAME_SQL = f"SELECT source_file, {DISTRICT_SQL} AS districtName FROM street_reports"

OUTCOME_LEFT_JOIN_SQL = f"""
SELECT s.*, o.outcome_type AS outcomeType
FROM ({READ_STREET_FEED_SQL}) s LEFT JOIN outcome_reports o ON s.crimeId = o.crime_id
"""

EXPORT_INCIDENTS_SQL = f"""
SELECT coalesce(crimeId, 'None') AS crimeId, coalesce(districtName, 'None') AS districtName, latitude, longitude,
       coalesce(crimeType, 'None') AS crimeType, coalesce(outcomeType, lastOutcome, 'None') AS lastOutcome
FROM ({OUTCOME_LEFT_JOIN_SQL})
"""

EXPORT_INCIDENTS_JSON_SQL = f"""
SELECT crimeId, crimeType, districtName, lastOutcome, latitude, longitude FROM ({EXPORT_INCIDENTS_SQL})
"""

EXPORT_INCIDENTS_LATEST_SQL = f"""
WITH latest AS (
  SELECT crime_id, outcome_type FROM outcome_reports
  WHERE crime_id IS NOT NULL AND outcome_type IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY month DESC, outcome_type DESC) = 1
)
SELECT coalesce(s.crimeId, 'None') AS crimeId, s.districtName, s.latitude, s.longitude,
       coalesce(s.crimeType, 'None') AS crimeType, coalesce(l.outcome_type, s.lastOutcome, 'None') AS lastOutcome
FROM ({READ_STREET_FEED_SQL}) s LEFT JOIN latest l ON s.crimeId = l.crime_id
"""

SCHEMA_CHECK_SQL = """
SELECT * FROM (VALUES ('street_reports', true), ('outcome_reports', true)) t(table_name, conforms)
"""

OUTCOME_OVERRIDE_SQL = f"""
SELECT s.crimeId, s.districtName, s.latitude, s.longitude, s.crimeType,
       coalesce(o.outcome_type, s.lastOutcome) AS lastOutcome
FROM ({READ_STREET_FEED_SQL}) s LEFT JOIN outcome_reports o ON s.crimeId = o.crime_id
"""

FILL_NULL_STRINGS_SQL = f"""
SELECT coalesce(crimeId, 'None') AS crimeId, coalesce(districtName, 'None') AS districtName, latitude, longitude,
       coalesce(crimeType, 'None') AS crimeType, coalesce(lastOutcome, 'None') AS lastOutcome
FROM ({READ_STREET_FEED_SQL})
"""

SCHEMA_CHECK_TYPES_SQL = """
SELECT * FROM (VALUES ('street_reports', true), ('outcome_reports', true)) t(table_name, conforms)
"""

RECORDS_VS_EXPORT_SQL = f"""
WITH fresh AS (SELECT districtName, count(*) AS n FROM ({EXPORT_INCIDENTS_SQL}) GROUP BY 1),
     published AS (SELECT districtName, count(*) AS n FROM crime_records GROUP BY 1)
SELECT coalesce(p.districtName, f.districtName) AS districtName, coalesce(p.n, 0) AS published,
       coalesce(f.n, 0) AS fresh, coalesce(f.n, 0) - coalesce(p.n, 0) AS difference
FROM published p FULL OUTER JOIN fresh f ON p.districtName = f.districtName
"""
