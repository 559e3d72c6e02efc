"""What became of crimes as time went on: how long they stay unresolved, and what was known at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_analytics.functions.columns import district_from_path, month_from_index, month_index
from incident_analytics.operators.joins import broadcast_if_small
from incident_analytics.plans.export import DISTRICT_SQL
from incident_analytics.sources import tables

# Outcome types of crimes that are still being worked on.
OPEN_STATUSES = ("Under investigation", "Awaiting court outcome")


def unresolved_curve(crimes: DataFrame, end: DataFrame) -> DataFrame:
    """Share of each group's crimes still unresolved after each number of months (Kaplan-Meier).

    ``crimes`` has ``group, start, resolved`` as running month numbers, ``resolved`` NULL for open crimes, and ``end`` is one row
    with the last month that was watched. Crimes still open then count for as long as they were followed.
    """
    watched = end.select(F.col("end")).scalar() - F.col("start")
    took = F.when(F.col("resolved").isNotNull(), F.greatest(F.col("resolved") - F.col("start"), F.lit(0)))  # greatest() skips NULL
    closed = took.isNotNull() & (took <= watched)
    # A crime leaves the curve in the month it is resolved, or when watching ends.
    left = crimes.where(watched >= 0).select("group", F.when(closed, took).otherwise(watched).alias("lag"), closed.cast("bigint").alias("resolved"))
    leaving = left.groupBy("group", "lag").agg(F.count("*").alias("leave"), F.sum("resolved").alias("resolved"))
    lags = leaving.groupBy("group").agg(F.max("lag").alias("last")).select("group", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("lag"))
    by_group = Window.partitionBy("group")
    onward = by_group.orderBy("lag").rowsBetween(0, Window.unboundedFollowing)
    so_far = by_group.orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    steps = lags.join(leaving, ["group", "lag"], "left").na.fill(0).withColumn("at_risk", F.sum("leave").over(onward))
    return steps.select(
        "group", F.col("lag").cast("int").alias("lag"), "at_risk", "resolved",
        F.product(1 - F.col("resolved") / F.col("at_risk")).over(so_far).alias("unresolved"),
    )


def unresolved_curve_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of crimes still unresolved after each number of months, per district."""
    outcomes = tables.read_outcome_table(spark, tables_dir)
    crimes = (
        tables.read_street_table(spark, tables_dir).where("crime_id is not null")
        .groupBy("crime_id", district_from_path("source_file").alias("group")).agg(F.min(month_index("month")).alias("start"))
    )
    resolved = (
        outcomes.where(F.col("crime_id").isNotNull() & F.col("outcome_type").isNotNull() & ~F.col("outcome_type").isin(*OPEN_STATUSES))
        .groupBy("crime_id").agg(F.min(month_index("month")).alias("resolved"))
    )
    end = outcomes.agg(F.max(month_index("month")).alias("end"))
    return unresolved_curve(crimes.join(resolved, "crime_id", "left"), end).withColumnRenamed("group", "districtName")


def open_share_by_month(spark: SparkSession, tables_dir: str, months_later: int = 6) -> DataFrame:
    """Per crime month, the share of identified crimes that were still open ``months_later`` months on, by what was known then."""
    crimes = (
        tables.read_street_table(spark, tables_dir).where("crime_id is not null")
        .groupBy("crime_id").agg(F.min(month_index("month")).alias("month"))
    )
    outcomes = (
        tables.read_outcome_table(spark, tables_dir).where("crime_id is not null and outcome_type is not null")
        .select("crime_id", month_index("month").alias("known"), "outcome_type").distinct()
    )
    in_time = F.when(F.col("known") <= F.col("month") + months_later, F.struct("known", "outcome_type"))
    latest = crimes.join(outcomes, "crime_id", "left").groupBy("crime_id", "month").agg(F.max(in_time)["outcome_type"].alias("latest"))
    counted = latest.groupBy("month").agg(
        F.count("*").alias("crimes"), F.count_if(F.col("latest").isin(*OPEN_STATUSES)).alias("open_crimes"), F.count_if(F.col("latest").isNull()).alias("without_outcome"),
    )
    return counted.select(month_from_index("month").alias("month"), "crimes", "open_crimes", "without_outcome", (F.col("open_crimes") / F.col("crimes")).alias("share"))


def outcome_history_latest_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crime, the last outcome its newest street row was published with, its latest outcome, and whether they differ."""
    files = tables.read_feed_files(spark, tables_dir).select(F.col("file_path").alias("source_file"), "modified_at")
    published = (
        tables.read_street_table(spark, tables_dir).where("crime_id is not null").select("crime_id", "source_file", "last_outcome_category")
        .join(broadcast_if_small(files), "source_file", "left")
        .groupBy("crime_id").agg(F.max(F.struct("modified_at", "last_outcome_category"))["last_outcome_category"].alias("published_outcome"))
    )
    latest = (
        tables.read_outcome_table(spark, tables_dir).where("crime_id is not null and outcome_type is not null")
        .groupBy("crime_id").agg(F.max(F.struct("month", "outcome_type"))["outcome_type"].alias("latest_outcome"))
    )
    changed = F.col("latest_outcome").isNotNull() & ~F.col("latest_outcome").eqNullSafe(F.col("published_outcome"))
    return published.join(latest, "crime_id", "left").select("crime_id", "published_outcome", "latest_outcome", changed.alias("changed"))


# --------------------------------------------------------------------------- reference SQL

_MONTH_SQL = "CAST(substr({0}, 1, 4) AS INT) * 12 + CAST(substr({0}, 6, 2) AS INT) - 1"

UNRESOLVED_CURVE_BY_DISTRICT_SQL = f"""
WITH crimes AS (
  SELECT crime_id, {DISTRICT_SQL} AS d, min({_MONTH_SQL.format('month')}) AS s FROM street_reports WHERE crime_id IS NOT NULL GROUP BY 1, 2),
done AS (
  SELECT crime_id, min({_MONTH_SQL.format('month')}) AS r FROM outcome_reports
  WHERE outcome_type NOT IN ('Under investigation', 'Awaiting court outcome') GROUP BY 1),
followed AS (
  SELECT d, s, CASE WHEN r IS NOT NULL THEN greatest(r, s) - s END AS took, (SELECT max({_MONTH_SQL.format('month')}) FROM outcome_reports) - s AS watched
  FROM crimes LEFT JOIN done USING (crime_id)),
steps AS (
  SELECT d, lag, count(*) FILTER (took IS NULL OR took >= lag) AS at_risk, count(*) FILTER (took = lag) AS resolved
  FROM followed JOIN range(0, 1000) t(lag) ON lag <= watched GROUP BY 1, 2)
SELECT d AS districtName, CAST(lag AS INT) AS lag, at_risk, resolved,
       product(1 - resolved / at_risk) OVER (PARTITION BY d ORDER BY lag) AS unresolved
FROM steps WHERE at_risk > 0
"""

OPEN_SHARE_BY_MONTH_SQL = f"""
WITH crimes AS (SELECT crime_id, min(month) AS month FROM street_reports WHERE crime_id IS NOT NULL GROUP BY 1),
latest AS (
  SELECT c.crime_id, c.month, (SELECT o.outcome_type FROM outcome_reports o
    WHERE o.crime_id = c.crime_id AND o.outcome_type IS NOT NULL AND {_MONTH_SQL.format('o.month')} <= {_MONTH_SQL.format('c.month')} + 6
    ORDER BY o.month DESC, o.outcome_type DESC LIMIT 1) AS latest
  FROM crimes c)
SELECT month, count(*) AS crimes, count(*) FILTER (latest IN ('Under investigation', 'Awaiting court outcome')) AS open_crimes,
       count(*) FILTER (latest IS NULL) AS without_outcome,
       count(*) FILTER (latest IN ('Under investigation', 'Awaiting court outcome')) / count(*) AS share
FROM latest GROUP BY 1
"""

OUTCOME_HISTORY_LATEST_CHANGE_SQL = """
WITH published AS (
  SELECT crime_id, last_outcome_category AS p FROM street_reports LEFT JOIN feed_files ON source_file = file_path WHERE crime_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY modified_at DESC NULLS LAST, last_outcome_category DESC NULLS LAST) = 1),
latest AS (
  SELECT crime_id, outcome_type AS l FROM outcome_reports WHERE crime_id IS NOT NULL AND outcome_type IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY month DESC, outcome_type DESC) = 1)
SELECT crime_id, p AS published_outcome, l AS latest_outcome, l IS NOT NULL AND l IS DISTINCT FROM p AS changed
FROM published LEFT JOIN latest USING (crime_id)
"""
