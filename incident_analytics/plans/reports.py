"""The report job and its documented reports over the published crime table.

The report job counts rows, or takes each group's percent of all rows, over any
grouping columns, then sorts by the measure and keeps the first rows. Reports read
the published table from a tables folder (``crime_records``) or from any path the
export wrote, as Parquet or JSON Lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from incident_analytics.functions.columns import percent_of
from incident_analytics.operators import metrics
from incident_analytics.sources import tables


def run_report(
    spark: SparkSession,
    path: str,
    kind: str,
    by: Sequence[str] = (),
    order: str = "desc",
    limit: int | None = metrics.DEFAULT_LIMIT,
    format: str = "parquet",
) -> DataFrame:
    """The report job on any table: ``kind`` is ``count`` or ``percent``, ``order`` ``asc`` or ``desc``.

    Every column of the table at ``path`` may be a group column. Parameters are checked before any row is
    counted: an unknown kind, order or group column raises ``ValueError``.
    """
    if kind not in metrics.KINDS:
        raise ValueError(f"kind must be one of {metrics.KINDS}, got {kind!r}")
    if order not in metrics.ORDERS:
        raise ValueError(f"order must be one of {metrics.ORDERS}, got {order!r}")
    return metrics.report(tables.read_any_table(spark, path, format), kind, by, order, limit)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_records_table(spark, tables_dir)


def kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count by crime type and last outcome, largest first, 20 rows (the job's defaults)."""
    return run_report(spark, tables.table_path(tables_dir, tables.RECORDS_TABLE), "count", ["crimeType", "lastOutcome"])


def kpi_total_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total number of rows of the published table."""
    return metrics.counts(_records(spark, tables_dir))


def kpi_top_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten districts with the most rows."""
    return metrics.report(_records(spark, tables_dir), "count", ["districtName"], "desc", 10)


def kpi_rarest_crime_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten least frequent crime types."""
    return metrics.report(_records(spark, tables_dir), "count", ["crimeType"], "asc", 10)


def kpi_percent_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each district's percent of all rows; the 20 largest."""
    return metrics.report(_records(spark, tables_dir), "percent", ["districtName"])


def kpi_percent_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole table's percent of itself: 100.0, or NULL when it is empty."""
    return metrics.shares(_records(spark, tables_dir))


def kpi_json_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District counts, one JSON object per district."""
    return metrics.as_json_rows(metrics.counts(_records(spark, tables_dir), ["districtName"]))


def kpi_count_by_district_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows for every district and crime type pair, no limit."""
    return metrics.counts(_records(spark, tables_dir), ["districtName", "crimeType"])


def kpi_percent_by_district_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of all rows for every district and crime type pair, no limit."""
    return metrics.shares(_records(spark, tables_dir), ["districtName", "crimeType"])


def report_any_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of raw street rows by police area and last outcome: the report job on a table other than the published one."""
    path = tables.table_path(tables_dir, tables.STREET_TABLE)
    return run_report(spark, path, "percent", ["falls_within", "last_outcome_category"], "desc", 1000)


# --------------------------------------------------------------------------- further breakdowns

def top_types_per_district(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent crime types in each district (ties by type, ascending)."""
    pairs = metrics.counts(_records(spark, tables_dir), ["districtName", "crimeType"]).withColumnRenamed("count", "rows")
    w = Window.partitionBy("districtName").orderBy(F.col("rows").desc(), F.col("crimeType").asc())
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def type_share_within_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crime type's percent of its own district's rows."""
    pairs = metrics.counts(_records(spark, tables_dir), ["districtName", "crimeType"])
    district_total = F.sum("count").over(Window.partitionBy("districtName"))
    return pairs.select("districtName", "crimeType", "count", percent_of(F.col("count"), district_total).alias("percent"))


def district_type_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by district and type, with a subtotal per district and a grand total (NULL marks them)."""
    return _records(spark, tables_dir).rollup("districtName", "crimeType").agg(F.count(F.lit(1)).alias("count"))


def type_by_district_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per district, one column per crime type, holding row counts (0 when none).

    The crime types become column names, so they are found first with a small
    distinct query; their number is bounded by Spark's pivot limit.
    """
    records = _records(spark, tables_dir)
    return records.groupBy("districtName").pivot("crimeType").agg(F.count(F.lit(1))).na.fill(0)


def distinct_crimes_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct identified crimes per district, as opposed to rows ('None' ids excluded)."""
    records = _records(spark, tables_dir)
    ident = F.when(F.col("crimeId") != "None", F.col("crimeId"))
    return records.groupBy("districtName").agg(F.count_distinct(ident).alias("crimes"))


CHARGED = "Suspect charged"


def charge_rate_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of identified crimes per district whose outcome history includes a charge."""
    records = _records(spark, tables_dir).where(F.col("crimeId") != "None")
    per_crime = records.groupBy("districtName", "crimeId").agg(
        F.max((F.col("lastOutcome") == CHARGED).cast("int")).alias("charged")
    )
    return per_crime.groupBy("districtName").agg(
        F.count(F.lit(1)).alias("crimes"),
        F.sum("charged").cast("long").alias("charged"),
    ).select("districtName", "crimes", "charged", (F.col("charged") / F.col("crimes")).alias("rate"))


def district_peer_comparison(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each district's charge rate beside the mean rate of the ``k`` districts whose mix of crime types is most like its own.

    Mixes are compared by the shares that they don't have in common. Identified crimes count once per type, rows without an id each.
    """
    records = _records(spark, tables_dir).where("districtName != ''").select("districtName", "crimeId", "crimeType", "lastOutcome")
    named = F.col("crimeId") != "None"
    crimes = records.where(named).select("districtName", "crimeId", "crimeType").distinct().drop("crimeId").unionByName(
        records.where(~named).select("districtName", "crimeType")
    )
    counts = crimes.groupBy("districtName", "crimeType").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("districtName"))
    mixes = counts.select("districtName", "crimeType", share.alias("share"))
    # A type that all districts have none of lets districts meet that share no other.
    nothing = mixes.select("districtName", F.lit(None).cast("string").alias("crimeType"), F.lit(0.0).alias("share")).distinct()
    mixes = mixes.unionByName(nothing).withColumn("crimeType", F.coalesce(F.concat(F.lit("="), "crimeType"), F.lit("")))
    other = mixes.select(F.col("districtName").alias("peer"), "crimeType", F.col("share").alias("peer_share"))
    distances = mixes.join(other, "crimeType").where("districtName != peer").groupBy("districtName", "peer").agg(
        F.round(2 - 2 * F.sum(F.least("share", "peer_share")), 9).alias("distance")
    )
    nearest = distances.withColumn("rank", F.row_number().over(Window.partitionBy("districtName").orderBy("distance", "peer"))).where(F.col("rank") <= k)
    charged = F.when(named, F.struct("crimeId"))
    rates = records.groupBy("districtName").agg(
        F.try_divide(F.count_distinct(F.when(F.col("lastOutcome") == CHARGED, charged)), F.count_distinct(charged)).alias("charge_rate")
    )
    peers = nearest.join(rates.select(F.col("districtName").alias("peer"), F.col("charge_rate").alias("rate")), "peer").groupBy("districtName").agg(
        F.sort_array(F.collect_list(F.struct("rank", "peer")))["peer"].alias("peers"), F.avg("rate").alias("peer_rate")
    )
    return rates.join(peers, "districtName", "left").select(
        "districtName", F.coalesce("peers", F.array().cast("array<string>")).alias("peers"), "charge_rate", "peer_rate"
    )


# --------------------------------------------------------------------------- reference SQL
# The same results in plain SQL over ``crime_records``. Percentages are rounded half
# away from zero on the shortest decimal text of the double, as Spark's round does.

def _pct_sql(part: str, whole: str) -> str:
    return f"CAST(round(CAST(CAST({part} / {whole} * 100 AS VARCHAR) AS DECIMAL(38,20)), 1) AS DOUBLE)"


KPI_REPORT_SQL = """
SELECT crimeType, lastOutcome, count(*) AS count FROM crime_records GROUP BY 1, 2
ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST LIMIT 20
"""
KPI_TOTAL_COUNT_SQL = "SELECT count(*) AS count FROM crime_records"
KPI_TOP_DISTRICTS_SQL = """
SELECT districtName, count(*) AS count FROM crime_records GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10
"""
KPI_RAREST_CRIME_TYPES_SQL = """
SELECT crimeType, count(*) AS count FROM crime_records GROUP BY 1 ORDER BY 2 ASC, 1 NULLS FIRST LIMIT 10
"""
KPI_PERCENT_BY_DISTRICT_SQL = f"""
SELECT districtName, {_pct_sql('count(*)', '(SELECT count(*) FROM crime_records)')} AS percent
FROM crime_records GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 20
"""
KPI_PERCENT_TOTAL_SQL = f"SELECT {_pct_sql('count(*)', 'nullif(count(*), 0)')} AS percent FROM crime_records"
KPI_JSON_ROWS_SQL = """
SELECT '{"districtName":' || to_json(districtName) || ',"count":' || CAST(count(*) AS VARCHAR) || '}' AS json_KPIs
FROM crime_records GROUP BY districtName
"""
KPI_COUNT_BY_DISTRICT_TYPE_SQL = "SELECT districtName, crimeType, count(*) AS count FROM crime_records GROUP BY 1, 2"
KPI_PERCENT_BY_DISTRICT_TYPE_SQL = f"""
SELECT districtName, crimeType, {_pct_sql('count(*)', '(SELECT count(*) FROM crime_records)')} AS percent
FROM crime_records GROUP BY 1, 2
"""
REPORT_ANY_COLUMN_SQL = f"""
SELECT falls_within, last_outcome_category, {_pct_sql('count(*)', '(SELECT count(*) FROM street_reports)')} AS percent
FROM street_reports GROUP BY 1, 2 ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST LIMIT 1000
"""
TOP_TYPES_PER_DISTRICT_SQL = """
SELECT * FROM (
  SELECT districtName, crimeType, count(*) AS rows,
         CAST(row_number() OVER (PARTITION BY districtName ORDER BY count(*) DESC, crimeType) AS INT) AS rank
  FROM crime_records GROUP BY 1, 2) WHERE rank <= 3
"""
TYPE_SHARE_WITHIN_DISTRICT_SQL = f"""
SELECT districtName, crimeType, count(*) AS count,
       {_pct_sql('count(*)', 'sum(count(*)) OVER (PARTITION BY districtName)')} AS percent
FROM crime_records GROUP BY 1, 2
"""
DISTRICT_TYPE_ROLLUP_SQL = """
SELECT districtName, crimeType, count(*) AS count FROM crime_records GROUP BY ROLLUP (districtName, crimeType)
"""
DISTINCT_CRIMES_BY_DISTRICT_SQL = """
SELECT districtName, count(DISTINCT CASE WHEN crimeId <> 'None' THEN crimeId END) AS crimes
FROM crime_records GROUP BY 1
"""
CHARGE_RATE_BY_DISTRICT_SQL = """
WITH per AS (
  SELECT districtName, crimeId, max(CASE WHEN lastOutcome = 'Suspect charged' THEN 1 ELSE 0 END) AS charged
  FROM crime_records WHERE crimeId <> 'None' GROUP BY 1, 2)
SELECT districtName, count(*) AS crimes, CAST(sum(charged) AS BIGINT) AS charged,
       CAST(sum(charged) AS DOUBLE) / count(*) AS rate
FROM per GROUP BY 1
"""
DISTRICT_PEER_COMPARISON_SQL = """
WITH r AS (SELECT * FROM crime_records WHERE districtName <> ''),
crimes AS (
  SELECT districtName AS d, crimeType AS t FROM (SELECT DISTINCT districtName, crimeId, crimeType FROM r WHERE crimeId <> 'None')
  UNION ALL SELECT districtName, crimeType FROM r WHERE crimeId = 'None'),
districts AS (SELECT DISTINCT d FROM crimes), types AS (SELECT DISTINCT t FROM crimes),
mix AS (
  SELECT d, t, count(c.x) / sum(count(c.x)) OVER (PARTITION BY d) AS s
  FROM districts CROSS JOIN types LEFT JOIN (SELECT d, t, 1 AS x FROM crimes) c USING (d, t) GROUP BY d, t),
near AS (
  SELECT a.d, b.d AS p, row_number() OVER (PARTITION BY a.d ORDER BY round(sum(abs(a.s - b.s)), 9), b.d) AS k
  FROM mix a JOIN mix b ON a.t = b.t AND a.d <> b.d GROUP BY 1, 2),
rates AS (
  SELECT districtName AS d, count(DISTINCT CASE WHEN crimeId <> 'None' AND lastOutcome = 'Suspect charged' THEN crimeId END)
         / nullif(count(DISTINCT CASE WHEN crimeId <> 'None' THEN crimeId END), 0) AS rate FROM r GROUP BY 1)
SELECT r.d AS districtName, coalesce(list(n.p ORDER BY n.k) FILTER (n.p IS NOT NULL), []) AS peers, r.rate AS charge_rate, avg(x.rate) AS peer_rate
FROM rates r LEFT JOIN near n ON n.d = r.d AND n.k <= 5 LEFT JOIN rates x ON x.d = n.p GROUP BY r.d, r.rate
"""
