"""Registers of crimes: one clean row per crime, every published state of a crime, and what differs from a published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_analytics.functions.columns import district_from_path, strict_double
from incident_analytics.operators.joins import broadcast_if_small
from incident_analytics.operators.reconcile import fill_missing
from incident_analytics.plans.export import DISTRICT_SQL, EXPORT_INCIDENTS_SQL, build_export
from incident_analytics.sources import tables
from incident_analytics.sources.feeds import RECORD_COLUMNS


def clean_id(column: str = "crime_id"):
    """An id in lower case without surrounding spaces; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def usual_spellings(values: DataFrame, column: str) -> DataFrame:
    """``spelling_key, usual``: the commonest of the spellings that differ only in case and surrounding spaces, ties to the smallest."""
    counts = values.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    best = F.min_by(F.col(column), F.struct(-F.col("n"), F.col(column)))
    return counts.groupBy(F.lower(F.trim(column)).alias("spelling_key")).agg(best.alias("usual"))


def build_register(street: DataFrame, outcomes: DataFrame, files: DataFrame) -> DataFrame:
    """One row per crime with its newest details, its latest outcome and its month.

    Ids match whatever their case and surrounding spaces. An id whose street rows show several months is shared by unrelated
    crimes and counts as missing. Street rows of one id are copies of one crime, of which the newest counts; a row without an id
    is a crime of its own, which no outcome belongs to.
    """
    listed = files.select(F.col("file_path").alias("source_file"), "modified_at")
    order = ["modified_at", "source_file", "crime_type", "latitude", "longitude", "last_outcome_category"]
    rows = street.select(clean_id().alias("id"), "month", *order[1:]).join(broadcast_if_small(listed), "source_file", "left")
    shared = rows.where("id is not null").groupBy("id").agg((F.min("month") < F.max("month")).alias("shared")).where("shared").select("id")
    shared = broadcast_if_small(shared)
    newest = (
        rows.where("id is not null").join(shared, "id", "left_anti")
        .groupBy("id").agg(F.max(F.struct(*order, "month")).alias("row")).select("id", "row.*")
    )
    alone = rows.where("id is null").unionByName(rows.join(shared, "id", "left_semi")).withColumn("id", F.lit(None).cast("string"))
    latest = (
        outcomes.select(clean_id().alias("id"), "month", "outcome_type").where("id is not null and outcome_type is not null")
        .groupBy("id").agg(F.max(F.struct("month", "outcome_type"))["outcome_type"].alias("latest"))
    )
    crimes = newest.join(latest, "id", "left").unionByName(alone, allowMissingColumns=True).withColumn("spelling_key", F.lower(F.trim("crime_type")))
    spelt = crimes.join(broadcast_if_small(usual_spellings(street, "crime_type")), "spelling_key", "left")
    return fill_missing(spelt.select(
        F.col("id").alias("crimeId"), district_from_path("source_file").alias("districtName"),
        strict_double("latitude", "latitude").alias("latitude"), strict_double("longitude", "longitude").alias("longitude"),
        F.col("usual").alias("crimeType"), F.coalesce("latest", "last_outcome_category").alias("lastOutcome"), "month",
    ))


def _written(spark: SparkSession, df: DataFrame, job: str, tables_dir: str, out: str | None) -> DataFrame:
    out = out or tables.job_dir(spark, job, tables_dir)
    tables.check_output_location(out, [tables_dir])
    return tables.read_table(spark, tables.write_table(df, out), schema=df.schema)


def crime_register(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """A clean register of crimes, written as a table that replaces the one before."""
    feeds = tables.read_street_table(spark, tables_dir), tables.read_outcome_table(spark, tables_dir), tables.read_feed_files(spark, tables_dir)
    return _written(spark, build_register(*feeds), "crime_register", tables_dir, out)


def build_versions(street: DataFrame, files: DataFrame) -> DataFrame:
    """Every published state of each crime with the time from which and until which it held.

    A state is published when its file was last modified; rows of unlisted files are left out. Equal states that follow one another
    are one version. Each row without an id is a version of its own that never ends.
    """
    state = ["districtName", "crimeType", "lastOutcome", "latitude", "longitude"]
    listed = files.select(F.col("file_path").alias("source_file"), F.col("modified_at").alias("valid_from"))
    rows = fill_missing(
        street.join(broadcast_if_small(listed), "source_file").select(
            "crime_id", district_from_path("source_file").alias("districtName"), F.col("crime_type").alias("crimeType"),
            F.col("last_outcome_category").alias("lastOutcome"), strict_double("latitude", "latitude").alias("latitude"),
            strict_double("longitude", "longitude").alias("longitude"), "valid_from", F.col("crime_id").isNotNull().alias("named"),
        )
    ).withColumnRenamed("crime_id", "crimeId")
    # One state per crime and time, so a window holds at most as many rows as there are publication times.
    states = rows.where("named").groupBy("crimeId", "valid_from").agg(F.max(F.struct(*state)).alias("state"))
    in_order = Window.partitionBy("crimeId").orderBy("valid_from")
    first = states.withColumn("before", F.lag("state").over(in_order)).where("not state <=> before")
    versions = first.withColumn("valid_to", F.lead("valid_from").over(in_order)).select("crimeId", "state.*", "valid_from", "valid_to")
    alone = rows.where("not named").drop("named").withColumn("valid_to", F.lit(None).cast("timestamp"))
    return versions.unionByName(alone).select(*RECORD_COLUMNS, "valid_from", "valid_to")


def crime_versions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The history of every crime's published states, written as a table that replaces the one before."""
    versions = build_versions(tables.read_street_table(spark, tables_dir), tables.read_feed_files(spark, tables_dir))
    return _written(spark, versions, "crime_versions", tables_dir, out)


def published_table_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows to add to and remove from the published table, and how many copies of each, to make it equal a fresh export."""
    fresh = build_export(tables.read_street_table(spark, tables_dir), tables.read_outcome_table(spark, tables_dir))
    published = tables.read_records_table(spark, tables_dir).select(*RECORD_COLUMNS)
    both = fresh.withColumn("n", F.lit(1)).unionByName(published.withColumn("n", F.lit(-1)))
    more = both.groupBy(*RECORD_COLUMNS).agg(F.sum("n").alias("more")).where("more != 0")
    return more.select(*RECORD_COLUMNS, F.when(F.col("more") > 0, "add").otherwise("remove").alias("action"), F.abs("more").alias("copies"))


# --------------------------------------------------------------------------- reference SQL

CRIME_REGISTER_SQL = f"""
WITH street AS (
  SELECT *, nullif(lower(trim(crime_id, ' ')), '') AS k FROM street_reports LEFT JOIN feed_files ON source_file = file_path),
shared AS (SELECT k FROM street WHERE k IS NOT NULL GROUP BY 1 HAVING count(DISTINCT month) > 1),
rows_ AS (SELECT *, CASE WHEN k NOT IN (SELECT k FROM shared) THEN k END AS id FROM street),
newest AS (
  SELECT * FROM rows_ WHERE id IS NULL UNION ALL
  SELECT * FROM (SELECT * FROM rows_ WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC NULLS LAST,
    source_file DESC, crime_type DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, last_outcome_category DESC NULLS LAST) = 1)),
latest AS (
  SELECT lower(trim(crime_id, ' ')) AS id, outcome_type FROM outcome_reports WHERE outcome_type IS NOT NULL AND crime_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(trim(crime_id, ' ')) ORDER BY month DESC, outcome_type DESC) = 1),
spelt AS (
  SELECT lower(trim(crime_type, ' ')) AS t, crime_type AS usual FROM street_reports WHERE crime_type IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY lower(trim(crime_type, ' ')) ORDER BY count(*) DESC, crime_type) = 1)
SELECT coalesce(n.id, 'None') AS crimeId, {DISTRICT_SQL} AS districtName, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
       coalesce(usual, 'None') AS crimeType, coalesce(outcome_type, last_outcome_category, 'None') AS lastOutcome, month
FROM newest n LEFT JOIN latest l ON n.id = l.id LEFT JOIN spelt ON lower(trim(crime_type, ' ')) = t
"""

CRIME_VERSIONS_SQL = f"""
WITH rows_ AS (
  SELECT crime_id, {DISTRICT_SQL} AS districtName, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
         coalesce(crime_type, 'None') AS crimeType, coalesce(last_outcome_category, 'None') AS lastOutcome, modified_at
  FROM street_reports JOIN feed_files ON source_file = file_path),
one AS (
  SELECT * FROM rows_ WHERE crime_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY crime_id, modified_at
    ORDER BY districtName DESC, crimeType DESC, lastOutcome DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1),
marked AS (
  SELECT *, row(districtName, crimeType, lastOutcome, latitude, longitude) AS s,
         lag(row(districtName, crimeType, lastOutcome, latitude, longitude)) OVER (PARTITION BY crime_id ORDER BY modified_at) AS before FROM one),
versions AS (SELECT *, lead(modified_at) OVER (PARTITION BY crime_id ORDER BY modified_at) AS valid_to FROM marked WHERE s IS DISTINCT FROM before)
SELECT crime_id AS crimeId, districtName, latitude, longitude, crimeType, lastOutcome, modified_at AS valid_from, valid_to FROM versions
UNION ALL SELECT 'None', districtName, latitude, longitude, crimeType, lastOutcome, modified_at, NULL FROM rows_ WHERE crime_id IS NULL
"""

PUBLISHED_TABLE_DELTA_SQL = f"""
WITH both_ AS (
  SELECT *, 1 AS n FROM ({EXPORT_INCIDENTS_SQL})
  UNION ALL SELECT crimeId, districtName, latitude, longitude, crimeType, lastOutcome, -1 FROM crime_records)
SELECT crimeId, districtName, latitude, longitude, crimeType, lastOutcome, CASE WHEN sum(n) > 0 THEN 'add' ELSE 'remove' END AS action, CAST(abs(sum(n)) AS BIGINT) AS copies
FROM both_ GROUP BY ALL HAVING sum(n) <> 0
"""
