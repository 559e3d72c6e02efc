"""Where crimes happen: grid cells, small statistical areas, named places.

Rankings per district (top places) aggregate first and rank the aggregated rows;
Spark inserts a per-task group limit below the window, so only the best few rows
of each district leave each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from incident_analytics.functions.columns import district_from_path, lenient_double
from incident_analytics.sources import tables


def _street(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_street_table(spark, tables_dir)


def grid_cells(street: DataFrame, size: float = 0.1) -> DataFrame:
    """Rows per ``size``-degree cell, keyed by the cell's south-west corner."""
    lat, lon = lenient_double("latitude"), lenient_double("longitude")
    scale = 1.0 / size
    located = street.select(lat.alias("lat"), lon.alias("lon")).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    return located.groupBy(
        (F.floor(F.col("lat") * scale) / scale).alias("cell_lat"),
        (F.floor(F.col("lon") * scale) / scale).alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def grid_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street rows per tenth-of-a-degree cell, for hot-spot maps."""
    return grid_cells(_street(spark, tables_dir))


def lsoa_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and active months per small statistical area."""
    s = _street(spark, tables_dir).where(F.col("lsoa_code").isNotNull())
    return s.groupBy("lsoa_code").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("month").alias("months"))


def repeat_locations(spark: SparkSession, tables_dir: str, threshold: int = 10) -> DataFrame:
    """Places with at least ``threshold`` street rows in one month."""
    s = _street(spark, tables_dir).where(F.col("location").isNotNull() & F.col("month").isNotNull())
    return (
        s.groupBy("month", "lsoa_code", "location")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= threshold)
    )


def top_locations_per_district(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` places with most street rows in each district (ties by place, ascending)."""
    s = _street(spark, tables_dir).where(F.col("location").isNotNull())
    per_place = s.groupBy(district_from_path("source_file").alias("districtName"), "location").agg(
        F.count(F.lit(1)).alias("rows")
    )
    w = Window.partitionBy("districtName").orderBy(F.col("rows").desc(), F.col("location").asc())
    return per_place.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def hot_spots(cells: DataFrame, value: str, limit: float) -> DataFrame:
    """``cell_lat, cell_lon, <value>_z`` for every cell, by the Getis-Ord statistic over the cell and its eight neighbours.

    ``cells`` are the study area, one row each with the number ``value``. The score is NULL where it can't be told (all cells
    alike, or every cell a neighbour), and at least ``limit`` in a hot spot, as ``<value>_hot`` says.
    """
    whole = cells.agg(F.count("*").alias("n"), F.avg(value).alias("mean"), F.stddev_pop(value).alias("spread"))
    n, mean, spread = (whole.select(c).scalar() for c in ("n", "mean", "spread"))
    steps = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
    # Each cell gives its number to the nine cells around it; only those of the study area keep the sum.
    sums = (
        cells.select("cell_lat", "cell_lon", value, steps.alias("to"))
        .groupBy((F.col("cell_lat") + F.col("to.i")).alias("cell_lat"), (F.col("cell_lon") + F.col("to.j")).alias("cell_lon"))
        .agg(F.sum(value).alias("s"), F.count("*").alias("w"), F.bool_or((F.col("to.i") == 0) & (F.col("to.j") == 0)).alias("inside"))
        .where("inside")
    )
    w = F.col("w")
    z = F.try_divide(F.col("s") - w * mean, spread * F.sqrt(F.try_divide(n * w - w * w, n - 1)))
    return sums.select("cell_lat", "cell_lon", z.alias(f"{value}_z"), F.coalesce(z >= limit, F.lit(False)).alias(f"{value}_hot"))


def hot_spot_changes(spark: SparkSession, tables_dir: str, first: str = "2017", second: str = "2018", limit: float = 2.576) -> DataFrame:
    """Significant hot spots of two years on a grid of hundredths of a degree, and whether each is new, lasting or gone."""
    at = [F.col(c).try_cast("decimal(20,10)").alias(c) for c in ("latitude", "longitude")]
    rows = _street(spark, tables_dir).select("crime_id", "month", *at).where(
        "latitude is not null and longitude is not null and not (latitude = 0 and longitude = 0)"
    ).where(F.substring("month", 1, 4).isin(first, second))
    crimes = rows.where("crime_id is not null").distinct().unionByName(rows.where("crime_id is null"))
    year = F.substring("month", 1, 4)
    cells = crimes.groupBy(*[F.floor(F.col(c) * 100).cast("int").alias(n) for c, n in (("latitude", "cell_lat"), ("longitude", "cell_lon"))]).agg(
        F.count_if(year == first).alias("first"), F.count_if(year == second).alias("second")
    )
    both = hot_spots(cells, "first", limit).join(hot_spots(cells, "second", limit), ["cell_lat", "cell_lon"])
    status = F.when(F.col("first_hot") & F.col("second_hot"), "lasting").when(F.col("second_hot"), "new").when(F.col("first_hot"), "gone")
    return both.select("cell_lat", "cell_lon", F.col("first_z").alias(f"z_{first}"), F.col("second_z").alias(f"z_{second}"), status.alias("status")).where("status is not null")


# --------------------------------------------------------------------------- reference SQL
# The same results in plain SQL over ``street_reports``, for the tests.

_DISTRICT = r"regexp_extract(regexp_extract(source_file, '[^/]*$'), '^[0-9]{4}-[0-9]{2}-(.*)-street\.csv$', 1)"

GRID_CELL_COUNTS_SQL = """
SELECT floor(CAST(latitude AS DOUBLE) * 10) / 10 AS cell_lat, floor(CAST(longitude AS DOUBLE) * 10) / 10 AS cell_lon,
       count(*) AS rows
FROM street_reports WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
"""
LSOA_COUNTS_SQL = """
SELECT lsoa_code, count(*) AS rows, count(DISTINCT month) AS months FROM street_reports
WHERE lsoa_code IS NOT NULL GROUP BY 1
"""
REPEAT_LOCATIONS_SQL = """
SELECT month, lsoa_code, location, count(*) AS rows FROM street_reports
WHERE location IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 10
"""
TOP_LOCATIONS_PER_DISTRICT_SQL = f"""
SELECT * FROM (
  SELECT {_DISTRICT} AS districtName, location, count(*) AS rows,
         CAST(row_number() OVER (PARTITION BY {_DISTRICT} ORDER BY count(*) DESC, location) AS INT) AS rank
  FROM street_reports WHERE location IS NOT NULL GROUP BY 1, 2) WHERE rank <= 5
"""
HOT_SPOT_CHANGES_SQL = """
WITH rows_ AS (
  SELECT crime_id, month, CAST(latitude AS DECIMAL(20, 10)) AS lat, CAST(longitude AS DECIMAL(20, 10)) AS lon FROM street_reports
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND substr(month, 1, 4) IN ('2017', '2018')),
crimes AS (SELECT DISTINCT * FROM rows_ WHERE crime_id IS NOT NULL UNION ALL SELECT * FROM rows_ WHERE crime_id IS NULL),
cells AS (
  SELECT CAST(floor(lat * 100) AS INT) AS a, CAST(floor(lon * 100) AS INT) AS o, count(*) FILTER (month LIKE '2017%') AS x, count(*) FILTER (month LIKE '2018%') AS y
  FROM crimes WHERE NOT (lat = 0 AND lon = 0) GROUP BY 1, 2),
whole AS (SELECT count(*) AS n, avg(x) AS mx, stddev_pop(x) AS sx, avg(y) AS my, stddev_pop(y) AS sy FROM cells),
near AS (SELECT c.a, c.o, count(*) AS w, sum(d.x) AS x, sum(d.y) AS y FROM cells c JOIN cells d ON abs(c.a - d.a) <= 1 AND abs(c.o - d.o) <= 1 GROUP BY 1, 2),
scored AS (
  SELECT a, o, (x - w * mx) / nullif(sx * sqrt((n * w - w * w) / (n - 1)), 0) AS zx, (y - w * my) / nullif(sy * sqrt((n * w - w * w) / (n - 1)), 0) AS zy FROM near, whole)
SELECT a AS cell_lat, o AS cell_lon, zx AS z_2017, zy AS z_2018,
       CASE WHEN zx >= 2.576 AND zy >= 2.576 THEN 'lasting' WHEN zy >= 2.576 THEN 'new' ELSE 'gone' END AS status
FROM scored WHERE zx >= 2.576 OR zy >= 2.576
"""
