"""Streaming jobs over the raw feeds.

Each job has two forms:

* ``start_<job>(spark, feed_path, out, trigger=None)`` starts a Structured
  Streaming query that keeps ``out`` current as files arrive and returns it;
* ``<job>(spark, tables_dir)`` runs the same query once over everything present
  (``availableNow``) and returns the resulting table.

Progress and state are kept in ``<out>/_checkpoint``; a restarted query neither
loses nor repeats rows. State sizes: the counts keep one row per (month, district);
the latest-outcome and dedup jobs keep one row per crime id (use the RocksDB state
store provider for large id sets); the lateness-bounded counts drop state for
months behind the watermark. All four are streaming aggregations, which combine
rows map-side before their shuffle, so a hot key is reduced inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from incident_analytics.functions.columns import district_from_path
from incident_analytics.sources import tables
from incident_analytics.sources.feeds import OUTCOME_SCHEMA, STREET_COLUMNS, STREET_SCHEMA
from incident_analytics.streaming.feeds import (
    merge_keyed,
    read_current,
    read_stream,
    replace_all,
    run_until_consumed,
)

AVAILABLE_NOW = {"availableNow": True}


def _writer(df: DataFrame, out: str, trigger: dict | None):
    return df.writeStream.option("checkpointLocation", f"{out}/_checkpoint").trigger(**(trigger or AVAILABLE_NOW))


def _paths(spark: SparkSession, tables_dir: str, job: str, table: str) -> tuple[str, str]:
    return tables.table_path(tables_dir, table), tables.resumable_dir(spark, job, tables_dir, [table])


# --------------------------------------------------------------------------- running counts

COUNTS_SCHEMA = StructType([
    StructField("month", StringType()), StructField("districtName", StringType()), StructField("crimes", LongType()),
])


def start_district_month_counts(spark: SparkSession, street_path: str, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Running street rows per (month, district); every batch commits the full, small table."""
    street = read_stream(spark, street_path, STREET_SCHEMA)
    counts = street.groupBy("month", district_from_path("source_file").alias("districtName")).agg(
        F.count(F.lit(1)).alias("crimes")
    )
    return _writer(counts, out, trigger).outputMode("complete").foreachBatch(replace_all(f"{out}/table")).start()


def stream_district_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street rows per month and district, counted as the street feed streams in."""
    src, out = _paths(spark, tables_dir, "stream_district_month_counts", tables.STREET_TABLE)
    run_until_consumed(start_district_month_counts(spark, src, out))
    return read_current(spark, f"{out}/table", COUNTS_SCHEMA)


# --------------------------------------------------------------------------- latest outcome per crime

LATEST_SCHEMA = StructType([
    StructField("crime_id", StringType()), StructField("month", StringType()), StructField("outcome_type", StringType()),
])


def start_latest_outcome(spark: SparkSession, outcome_path: str, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Each crime's latest outcome (greatest month, then type), upserted per batch by crime id.

    The running maximum is operator state, so the answer does not depend on the
    order in which outcomes arrive.
    """
    outcomes = read_stream(spark, outcome_path, OUTCOME_SCHEMA)
    best = (
        outcomes.where(F.col("crime_id").isNotNull() & F.col("outcome_type").isNotNull())
        .groupBy("crime_id")
        .agg(F.max(F.struct("month", "outcome_type")).alias("b"))
        .select("crime_id", F.col("b.month").alias("month"), F.col("b.outcome_type").alias("outcome_type"))
    )
    return _writer(best, out, trigger).outputMode("update").foreachBatch(merge_keyed(f"{out}/table", ["crime_id"])).start()


def stream_latest_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crime's latest outcome, maintained as outcome rows stream in."""
    src, out = _paths(spark, tables_dir, "stream_latest_outcome", tables.OUTCOME_TABLE)
    run_until_consumed(start_latest_outcome(spark, src, out))
    return read_current(spark, f"{out}/table", LATEST_SCHEMA)


# --------------------------------------------------------------------------- one row per crime id

def start_dedup_crimes(spark: SparkSession, street_path: str, out: str, trigger: dict | None = None) -> StreamingQuery:
    """One street row per identified crime id, kept as a table upserted by id.

    The kept row is the smallest of the id's rows (all columns compared in order),
    held as aggregation state, so the result does not depend on arrival order or
    on restarts. The aggregation combines rows map-side before its shuffle, so an
    id carried by a large share of all rows is reduced inside each task first.
    """
    street = read_stream(spark, street_path, STREET_SCHEMA)
    first = (
        street.where(F.col("crime_id").isNotNull())
        .groupBy("crime_id")
        .agg(F.min(F.struct(*[F.col(c) for c in STREET_COLUMNS])).alias("r"))
        .select("r.*")
    )
    sink = merge_keyed(f"{out}/table", ["crime_id"])
    return _writer(first, out, trigger).outputMode("update").foreachBatch(sink).start()


def stream_dedup_crimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One street row per distinct crime id, as the street feed streams in."""
    src, out = _paths(spark, tables_dir, "stream_dedup_crimes", tables.STREET_TABLE)
    run_until_consumed(start_dedup_crimes(spark, src, out))
    return read_current(spark, f"{out}/table", STREET_SCHEMA).select(*STREET_COLUMNS)


# --------------------------------------------------------------------------- lateness bound

LATE_SCHEMA = StructType([
    StructField("month", StringType()), StructField("outcome_type", StringType()), StructField("outcomes", LongType()),
])


def start_late_outcomes(
    spark: SparkSession,
    outcome_path: str,
    out: str,
    lateness: str = "92 days",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Outcomes per (month, type), counting only outcomes that arrive within ``lateness``.

    An outcome's event time is the first day of its month. The watermark trails the
    latest month seen by ``lateness``; an outcome for a month already behind the
    watermark is dropped, and that month's state is released. Rows whose month is
    missing or no month have no event time and are left out.
    """
    outcomes = read_stream(spark, outcome_path, OUTCOME_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    timed = outcomes.withColumn(
        "event_time", F.try_to_timestamp(F.concat(F.col("month"), F.lit("-01")), F.lit("yyyy-MM-dd"))
    ).where(F.col("event_time").isNotNull())
    counts = (
        timed.withWatermark("event_time", lateness)
        .groupBy("event_time", "month", "outcome_type")
        .agg(F.count(F.lit(1)).alias("outcomes"))
        .select("month", "outcome_type", "outcomes")
    )
    sink = merge_keyed(f"{out}/table", ["month", "outcome_type"])
    return _writer(counts, out, trigger).outputMode("update").foreachBatch(sink).start()


def stream_late_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts per month and type under a three-month lateness bound."""
    src, out = _paths(spark, tables_dir, "stream_late_outcomes", tables.OUTCOME_TABLE)
    run_until_consumed(start_late_outcomes(spark, src, out))
    return read_current(spark, f"{out}/table", LATE_SCHEMA)


# --------------------------------------------------------------------------- reference SQL
# The latest outcome per crime, and the row kept per crime id, in plain SQL over the
# raw tables, for the tests.

STREAM_LATEST_OUTCOME_SQL = """
SELECT crime_id, month, outcome_type FROM outcome_reports
WHERE crime_id IS NOT NULL AND outcome_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY month DESC, outcome_type DESC) = 1
"""

STREAM_DEDUP_CRIMES_SQL = (
    "SELECT " + ", ".join(STREET_COLUMNS) + " FROM street_reports WHERE crime_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in STREET_COLUMNS if c != "crime_id")
    + ") = 1"
)

# One micro-batch drops nothing, so a feed read in a single batch gives plain counts.
STREAM_LATE_OUTCOMES_SINGLE_BATCH_SQL = """
SELECT month, outcome_type, count(*) AS outcomes FROM outcome_reports WHERE month IS NOT NULL GROUP BY 1, 2
"""
