"""Distinct counts, heavy hitters and samples.

* :func:`approx_distinct_crimes` - distinct ids per district from HyperLogLog
  sketches (fixed size per district and task, merged map-side).
* :func:`approx_top_locations` - heavy-hitter places, counted exactly with
  map-side combining, so only one (place, count) pair per task moves.
* :func:`stratified_sample` - about one percent of the rows of every district,
  chosen by random numbers only, with the per-district count kept close to target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from incident_analytics.functions.columns import district_from_path
from incident_analytics.sources import tables
from incident_analytics.sources.feeds import STREET_COLUMNS

# log2 of the HyperLogLog register count: 2^14 registers give about 0.8% standard
# error; small sets are kept as exact lists of hashed ids before switching to registers.
HLL_LG_K = 14


def approx_distinct(df: DataFrame, by: str | None, value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per ``by`` group (one row per group with a value)."""
    values = df.where(F.col(value).isNotNull())
    sketch = F.hll_sketch_agg(F.col(value), lg_k)
    grouped = values.groupBy(by).agg(sketch.alias("_s")) if by else values.agg(sketch.alias("_s"))
    keys = [by] if by else []
    return grouped.select(*keys, F.hll_sketch_estimate("_s").alias("estimate"))


def approx_distinct_crimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct crime ids per district of the street feed."""
    street = tables.read_street_table(spark, tables_dir).select(
        district_from_path("source_file").alias("districtName"), "crime_id"
    )
    return approx_distinct(street, "districtName", "crime_id").select(
        "districtName", F.col("estimate").cast("long").alias("crimes")
    )


def heavy_hitters(df: DataFrame, column: str, share: float = 0.005) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of all rows, with their row counts.

    Counts are exact: each task combines its rows into one count per value before
    the shuffle, so only (value, count) pairs move, however skewed the values are.
    The total is the sum of the group counts (NULL values included) taken as a
    scalar subquery over the same aggregation, so the input is scanned once and the
    result stays lazy.
    """
    grouped = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    total = grouped.agg(F.sum("rows")).scalar()
    return grouped.where(F.col(column).isNotNull() & (F.col("rows") >= F.lit(share) * total))


def approx_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places holding at least half a percent of all street rows."""
    return heavy_hitters(tables.read_street_table(spark, tables_dir), "location")


def stratified(
    df: DataFrame, stratum: str, fraction: float = 0.01, seed: int = 42, buckets: int = 16384
) -> DataFrame:
    """About ``fraction`` of the rows of every ``stratum`` value; columns unchanged.

    Each row draws a uniform random number; a row's inclusion depends only on that
    number and its stratum, never on its other values. Rows drawing less than twice
    the fraction are candidates (materialised once so the draws are fixed). A
    histogram of candidate draws per stratum sets each stratum's cut-off so that the
    number kept is the closest a bucket boundary allows to ``fraction`` of the
    stratum's rows. Everything per stratum is a bounded histogram, so a stratum
    holding most of the rows costs no more than a small one.
    """
    spark = df.sparkSession
    tables.ensure_checkpoint_dir(spark)
    width = 2.0 * fraction
    cols = df.columns
    drawn = df.withColumn("_u", F.rand(seed))
    candidates = (
        drawn.where(F.col("_u") < width)
        .withColumn("_b", F.floor(F.col("_u") / width * buckets).cast("int"))
        .checkpoint()
    )
    sizes = df.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    hist = candidates.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_cum", F.sum("_c").over(w)).join(sizes, stratum)
    target = F.round(F.col("_n") * fraction)
    # For each bucket, how far the kept count would be from target if the cut-off were
    # at the end of that bucket; bucket -1 (keep nothing) competes too.
    scored = cum.select(stratum, "_b", F.abs(F.col("_cum") - target).alias("_err"))
    none_kept = sizes.select(stratum, F.lit(-1).alias("_b"), F.abs(target).alias("_err"))
    best = (
        scored.unionByName(none_kept)
        .groupBy(stratum)
        .agg(F.min(F.struct("_err", "_b")).alias("_best"))
        .select(stratum, F.col("_best._b").alias("_cut"))
    )
    kept = candidates.join(best, stratum).where(F.col("_b") <= F.col("_cut"))
    return kept.select(*cols)


def stratified_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01) -> DataFrame:
    """About one percent of the street rows of every district, all columns unchanged."""
    street = tables.read_street_table(spark, tables_dir).select(*STREET_COLUMNS)
    with_district = street.withColumn("_district", district_from_path("source_file"))
    return stratified(with_district, "_district", fraction).select(*STREET_COLUMNS)


# --------------------------------------------------------------------------- reference SQL
# The heavy-hitter places in plain SQL over ``street_reports``, for the tests (the
# job counts exactly, so the two agree row for row).

APPROX_TOP_LOCATIONS_SQL = """
SELECT location, count(*) AS rows FROM street_reports WHERE location IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.005 * (SELECT count(*) FROM street_reports)
"""
