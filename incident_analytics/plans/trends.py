"""Monthly time series of street crimes per district, and what is derived from them.

The series is ``crimes`` per (month, district): month is the row's own month, the
district comes from the file name, and every row counts, repeats included. It is
one aggregation with map-side combining; everything after it (ranks, previous
month, rolling sums, spikes, trend lines) runs on that small aggregated table, so
a district holding a third of all rows costs no more than any other.

Calendar arithmetic uses a month index (``year * 12 + month - 1``): the previous
calendar month is index - 1 whether or not it has rows, which is what window
frames over the index (``rangeBetween``) express.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from incident_analytics.functions.columns import (
    SERIES_END,
    SERIES_START,
    district_from_path,
    month_from_index,
    month_index,
    month_span,
)
from incident_analytics.sources import tables


def monthly_counts(street: DataFrame) -> DataFrame:
    """``month, districtName, crimes`` over all street rows (a NULL month is its own group)."""
    return street.groupBy("month", district_from_path("source_file").alias("districtName")).agg(
        F.count(F.lit(1)).alias("crimes")
    )


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_counts(tables.read_street_table(spark, tables_dir))


def monthly_counts_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street crime rows per month and district."""
    return _series(spark, tables_dir)


def _by_month_index(series: DataFrame) -> Window:
    return Window.partitionBy("districtName").orderBy(F.col("_m"))


def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each district-month against the calendar month before (0 when that month had none)."""
    s = _series(spark, tables_dir).where(F.col("month").isNotNull()).withColumn("_m", month_index("month"))
    prev = F.sum("crimes").over(_by_month_index(s).rangeBetween(-1, -1))
    return s.select(
        "month", "districtName", "crimes", F.coalesce(prev, F.lit(0)).cast("long").alias("previous")
    ).withColumn("change", F.col("crimes") - F.col("previous"))


def rolling_three_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crimes in the month and the two calendar months before it, per district."""
    s = _series(spark, tables_dir).where(F.col("month").isNotNull()).withColumn("_m", month_index("month"))
    total = F.sum("crimes").over(_by_month_index(s).rangeBetween(-2, 0))
    return s.select("month", "districtName", "crimes", total.cast("long").alias("crimes_3m"))


def district_rank_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Districts ranked by crimes within each month (equal counts share a rank)."""
    s = _series(spark, tables_dir).where(F.col("month").isNotNull())
    w = Window.partitionBy("month").orderBy(F.col("crimes").desc())
    return s.withColumn("rank", F.rank().over(w))


def _span_series(street: DataFrame, start: str, end: str) -> DataFrame:
    """Per district with any row: its count in every month of the span, 0 where none.

    The span's months are exploded per district (no join of the two lists).
    """
    counts = monthly_counts(street)
    span = month_span(start, end)
    districts = counts.select("districtName").distinct()
    grid = districts.select("districtName", F.posexplode(F.array(*[F.lit(m) for m in span])).alias("t", "month"))
    in_span = counts.where(F.col("month").isin(span))
    return grid.join(in_span, ["districtName", "month"], "left").select(
        "districtName", "month", "t", F.coalesce("crimes", F.lit(0)).alias("crimes")
    )


def monthly_spikes(
    spark: SparkSession, tables_dir: str, start: str = SERIES_START, end: str = SERIES_END, sigmas: float = 2.0
) -> DataFrame:
    """Months where a district's count exceeds its own monthly mean by more than two standard deviations.

    Mean and (population) standard deviation are over the district's counts for every
    month of the span, 0 where it had none; districts without a row in the span are left out.
    """
    street = tables.read_street_table(spark, tables_dir)
    span = month_span(start, end)
    active = monthly_counts(street).where(F.col("month").isin(span)).select("districtName").distinct()
    series = _span_series(street, start, end).join(active, "districtName", "left_semi")
    w = Window.partitionBy("districtName")
    stats = series.select(
        "districtName", "month", "crimes",
        F.avg("crimes").over(w).alias("mean"),
        F.stddev_pop("crimes").over(w).alias("sd"),
    )
    return stats.where(F.col("crimes") > F.col("mean") + sigmas * F.col("sd")).select(
        "districtName", "month", F.col("crimes").cast("long").alias("crimes"), "mean", "sd"
    )


def monthly_trend_forecast(
    spark: SparkSession, tables_dir: str, start: str = SERIES_START, end: str = SERIES_END
) -> DataFrame:
    """Least-squares line through each district's monthly counts, projected one month ahead.

    With t = 0..n-1 over the span and y_t the count (0 where none), the slope is
    ``sum((t - t_mean) * y) / sum((t - t_mean)^2)``; both sums come from one
    aggregation over the district's months that have rows, because months without
    rows add nothing to them.
    """
    n = len(month_span(start, end))
    t_mean = (n - 1) / 2.0
    sxx = sum((t - t_mean) ** 2 for t in range(n))
    counts = monthly_counts(tables.read_street_table(spark, tables_dir))
    t = (month_index("month") - month_index(F.lit(start))).alias("t")
    in_span = F.col("t").between(0, n - 1)
    per = counts.select("districtName", t, "crimes").groupBy("districtName").agg(
        F.sum(F.when(in_span, F.col("crimes")).otherwise(0)).alias("sy"),
        F.sum(F.when(in_span, (F.col("t") - t_mean) * F.col("crimes")).otherwise(0.0)).alias("sty"),
    )
    slope = F.col("sty") / F.lit(sxx)
    intercept = F.col("sy") / F.lit(float(n)) - slope * F.lit(t_mean)
    return per.select(
        "districtName",
        slope.alias("slope"),
        intercept.alias("intercept"),
        (intercept + slope * F.lit(float(n))).alias("forecast"),
    )


def area_crime_forecast(spark: SparkSession, tables_dir: str, tested_months: int = 6) -> DataFrame:
    """Next month's crimes for every small area, and forecasts of the newest months beside what happened then.

    A forecast sees earlier months only. It lies between the area's own monthly mean and that of all areas: the more the areas'
    means differ beyond what chance explains, the more the own one counts.
    """
    street = tables.read_street_table(spark, tables_dir).where("lsoa_code is not null")
    counts = street.groupBy("lsoa_code", month_index("month").alias("at")).agg(F.count(F.lit(1)).alias("n")).where("at is not null")
    newest = tables.read_street_table(spark, tables_dir).agg(F.max(month_index("month"))).scalar()
    targets = F.explode(F.sequence(newest - (tested_months - 1), newest + 1))
    before = F.when(F.col("at") < F.col("target"), F.col("n"))
    areas = counts.withColumn("newest", newest).select("*", targets.alias("target")).groupBy("target", "lsoa_code").agg(
        F.sum(before).alias("total"), F.min(F.when(before.isNotNull(), F.col("at"))).alias("first"),
        F.sum(F.when(F.col("at") == F.col("target"), F.col("n")).otherwise(0)).alias("actual"), F.first("newest").alias("newest"),
    ).where("total is not null")
    # Per target: the months seen so far, and how far the areas' means spread.
    overall = areas.groupBy("target").agg((F.col("target") - F.min("first")).alias("months"), F.avg("total").alias("mean"), F.var_pop("total").alias("variance"))
    # Counts vary by chance as much as their mean; what is left of the variance tells the areas apart.
    own = F.coalesce(F.greatest(F.lit(0.0), F.try_divide(F.col("variance") - F.col("mean"), F.col("variance"))), F.lit(0.0))
    forecast = (F.col("mean") + own * (F.col("total") - F.col("mean"))) / F.col("months")
    return areas.join(F.broadcast(overall), "target").select(
        "lsoa_code", month_from_index("target").alias("month"), forecast.alias("forecast"),
        F.when(F.col("target") <= F.col("newest"), F.col("actual")).alias("actual"),
    )


# --------------------------------------------------------------------------- reference SQL
# The same results in plain SQL over ``street_reports``, for the tests.

_DISTRICT = r"regexp_extract(regexp_extract(source_file, '[^/]*$'), '^[0-9]{4}-[0-9]{2}-(.*)-street\.csv$', 1)"
_IDX = "(CAST(substr(month, 1, 4) AS INT) * 12 + CAST(substr(month, 6, 2) AS INT) - 1)"

MONTHLY_COUNTS_BY_DISTRICT_SQL = f"""
SELECT month, {_DISTRICT} AS districtName, count(*) AS crimes FROM street_reports GROUP BY 1, 2
"""
_SERIES = f"""
SELECT month, {_DISTRICT} AS districtName, {_IDX} AS m, count(*) AS crimes
FROM street_reports WHERE month IS NOT NULL GROUP BY 1, 2, 3
"""
MONTH_OVER_MONTH_CHANGE_SQL = f"""
WITH c AS ({_SERIES})
SELECT a.month, a.districtName, a.crimes, coalesce(b.crimes, 0) AS previous, a.crimes - coalesce(b.crimes, 0) AS change
FROM c a LEFT JOIN c b ON a.districtName = b.districtName AND b.m = a.m - 1
"""
ROLLING_THREE_MONTH_COUNTS_SQL = f"""
WITH c AS ({_SERIES})
SELECT a.month, a.districtName, a.crimes, CAST(sum(b.crimes) AS BIGINT) AS crimes_3m
FROM c a JOIN c b ON a.districtName = b.districtName AND b.m BETWEEN a.m - 2 AND a.m
GROUP BY 1, 2, 3
"""
DISTRICT_RANK_BY_MONTH_SQL = f"""
WITH c AS ({_SERIES})
SELECT month, districtName, crimes, CAST(rank() OVER (PARTITION BY month ORDER BY crimes DESC) AS INT) AS rank FROM c
"""
_SPAN = f"""
WITH c AS ({_SERIES}),
months AS (SELECT i AS t, strftime(make_date(2017, 1, 1) + INTERVAL (i) MONTH, '%Y-%m') AS month FROM range(24) r(i)),
grid AS (SELECT d.districtName, months.t, months.month FROM (SELECT DISTINCT districtName FROM c) d, months),
s AS (SELECT g.districtName, g.month, g.t, coalesce(c.crimes, 0) AS crimes
      FROM grid g LEFT JOIN c ON c.districtName = g.districtName AND c.month = g.month)
"""
MONTHLY_SPIKES_SQL = f"""
{_SPAN},
active AS (SELECT DISTINCT districtName FROM c WHERE month BETWEEN '2017-01' AND '2018-12'),
st AS (SELECT s.*, avg(crimes) OVER (PARTITION BY s.districtName) AS mean,
              stddev_pop(crimes) OVER (PARTITION BY s.districtName) AS sd
       FROM s JOIN active USING (districtName))
SELECT districtName, month, crimes, mean, sd FROM st WHERE crimes > mean + 2 * sd
"""
MONTHLY_TREND_FORECAST_SQL = f"""
{_SPAN},
fit AS (SELECT districtName, regr_slope(crimes, t) AS slope, regr_intercept(crimes, t) AS intercept
        FROM s GROUP BY 1)
SELECT d.districtName, coalesce(slope, 0) AS slope, coalesce(intercept, 0) AS intercept,
       coalesce(intercept, 0) + 24 * coalesce(slope, 0) AS forecast
FROM (SELECT DISTINCT {_DISTRICT} AS districtName FROM street_reports) d LEFT JOIN fit USING (districtName)
"""
