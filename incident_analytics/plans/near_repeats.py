"""Do crimes of one type follow each other closely in place and time, more often than chance would give?"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.functions.columns import lenient_double, month_index
from incident_analytics.sources import tables

EARTH_RADIUS = 6_371_000.0
# Distances in metres up to which pairs are told apart; farther pairs have no band.
BANDS = (250, 500, 1000)


def located_crimes(street: DataFrame) -> DataFrame:
    """Crimes per ``type, latitude, longitude, month`` as ``n``; ``month`` is a running number.

    Street rows that share an id, type, month and place are one crime, every row without an id is one. Rows without a type
    or a usable place are left out. Types differ neither by case nor by surrounding spaces.
    """
    rows = street.select(
        "crime_id", F.lower(F.trim("crime_type")).alias("type"), month_index("month").alias("month"),
        lenient_double("latitude").alias("latitude"), lenient_double("longitude").alias("longitude"),
    ).where("type is not null and month is not null and latitude is not null and longitude is not null and not (latitude = 0 and longitude = 0)")
    place = ["type", "latitude", "longitude", "month"]
    once = rows.where("crime_id is not null").distinct().select(*place)
    return once.unionByName(rows.where("crime_id is null").select(*place)).groupBy(*place).agg(F.count("*").alias("n"))


def close_pairs(crimes: DataFrame, bands: tuple[int, ...] = BANDS) -> DataFrame:
    """``type, band, lag, pairs`` over all pairs of crimes no farther apart than the last band.

    Space is cut into cubes as wide as the last band is long, so the two ends of a close pair lie in the same cube or in
    neighbouring ones, anywhere on Earth. Each place looks into its own cube and half of those around it, which meets every
    pair of places once. The crimes around a place are added up by band and month before they are paired with its own, so
    pairs of crimes are never listed.
    """
    lat, lon, size = F.radians("latitude"), F.radians("longitude"), float(bands[-1])
    at = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = crimes.select("*", *[(EARTH_RADIUS * v).alias(k) for k, v in at.items()])
    cube = [F.floor(F.col(k) / size) for k in at]
    place = ["latitude", "longitude", *at]

    around = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1) if (i, j, k) >= (0, 0, 0)]
    steps = F.explode(F.array(*[F.struct(*[F.lit(v).alias(f"d{i}") for i, v in enumerate(step)]) for step in around])).alias("step")
    centres = placed.select("type", *place).distinct().select("type", *[F.col(c).alias(f"{c}_a") for c in place], *[c.alias(f"c{i}") for i, c in enumerate(cube)], steps)
    centres = centres.select(
        "type", *[f"{c}_a" for c in place], *[(F.col(f"c{i}") + F.col(f"step.d{i}")).alias(f"c{i}") for i in range(3)],
        (F.greatest(*[F.abs(f"step.d{i}") for i in range(3)]) == 0).alias("home"),
    )
    others = placed.select("type", *[F.col(c).alias(f"{c}_b") for c in place], F.col("month").alias("month_b"), "n", *[c.alias(f"c{i}") for i, c in enumerate(cube)])

    # Straight through the Earth: compared with chords, no distance needs an arc function.
    chord = sum((F.col(f"{k}_a") - F.col(f"{k}_b")) ** 2 for k in at)
    band = F.when((F.col("latitude_a") == F.col("latitude_b")) & (F.col("longitude_a") == F.col("longitude_b")), 0)
    for metres in bands:
        band = band.when(chord <= (2 * EARTH_RADIUS * math.sin(metres / 2 / EARTH_RADIUS)) ** 2, metres)
    onward = F.struct("latitude_a", "longitude_a") <= F.struct(F.col("latitude_b").alias("latitude_a"), F.col("longitude_b").alias("longitude_a"))
    near = (
        centres.join(others, ["type", "c0", "c1", "c2"]).where(~F.col("home") | onward)
        .groupBy("type", F.col("latitude_a").alias("latitude"), F.col("longitude_a").alias("longitude"), band.alias("band"), "month_b")
        .agg(F.sum("n").alias("n_b")).where("band is not null")
    )
    # At one place every two months meet once; what happened there in one month is paired by a formula.
    apart = crimes.join(near, ["type", "latitude", "longitude"]).where("band > 0 or month < month_b").select(
        "type", "band", F.abs(F.col("month") - F.col("month_b")).alias("lag"), (F.col("n") * F.col("n_b")).alias("pairs")
    )
    together = crimes.where("n > 1").select("type", F.lit(0).alias("band"), F.lit(0).alias("lag"), F.expr("n * (n - 1) div 2").alias("pairs"))
    return apart.unionByName(together).groupBy("type", "band", "lag").agg(F.sum("pairs").alias("pairs"))


def pairs_by_lag(crimes: DataFrame) -> DataFrame:
    """``type, lag, at_lag``: all pairs of crimes by the months between them, from monthly totals."""
    months = crimes.groupBy("type", "month").agg(F.sum("n").alias("n"))
    later = months.select("type", F.col("month").alias("later"), F.col("n").alias("m"))
    apart = months.join(later, "type").where("later > month").select("type", (F.col("later") - F.col("month")).alias("lag"), (F.col("n") * F.col("m")).alias("at_lag"))
    same = months.select("type", F.lit(0).alias("lag"), F.expr("n * (n - 1) div 2").alias("at_lag"))
    return apart.unionByName(same).groupBy("type", "lag").agg(F.sum("at_lag").alias("at_lag"))


def near_repeat_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of crimes of one type by distance band and months apart, against the number expected if place and time were independent."""
    crimes = located_crimes(tables.read_street_table(spark, tables_dir))
    close, by_lag = close_pairs(crimes), pairs_by_lag(crimes)
    by_band = close.groupBy("type", "band").agg(F.sum("pairs").alias("in_band"))
    every = by_lag.groupBy("type").agg(F.sum("at_lag").alias("every"))
    expected = F.col("in_band").cast("double") * F.col("at_lag") / F.col("every")
    return (
        close.join(by_band, ["type", "band"]).join(by_lag, ["type", "lag"]).join(every, "type")
        .select("type", "band", F.col("lag").cast("int").alias("lag"), "pairs", expected.alias("expected"), (F.col("pairs") / expected).alias("ratio"))
    )


# --------------------------------------------------------------------------- reference SQL
# Every pair is listed and measured by the haversine formula.

NEAR_REPEAT_PATTERNS_SQL = """
WITH rows_ AS (
  SELECT crime_id, lower(trim(crime_type, ' ')) AS type, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon,
         CAST(substr(month, 1, 4) AS INT) * 12 + CAST(substr(month, 6, 2) AS INT) AS m
  FROM street_reports WHERE crime_type IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT (CAST(latitude AS DOUBLE) = 0 AND CAST(longitude AS DOUBLE) = 0)),
crimes AS (
  SELECT type, lat, lon, m, row_number() OVER () AS k FROM (
    SELECT DISTINCT * FROM rows_ WHERE crime_id IS NOT NULL UNION ALL SELECT * FROM rows_ WHERE crime_id IS NULL)),
pairs_ AS (
  SELECT a.type, abs(a.m - b.m) AS lag,
         CASE WHEN a.lat = b.lat AND a.lon = b.lon THEN 0 ELSE 2 * 6371000 * asin(least(1, sqrt(
           sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) END AS metres
  FROM crimes a JOIN crimes b ON a.type = b.type AND a.k < b.k),
banded AS (
  SELECT type, lag, CASE WHEN metres = 0 THEN 0 WHEN metres <= 250 THEN 250 WHEN metres <= 500 THEN 500 WHEN metres <= 1000 THEN 1000 END AS band, count(*) AS pairs
  FROM pairs_ GROUP BY ALL),
expected AS (
  SELECT *, CAST(sum(pairs) OVER (PARTITION BY type, band) AS DOUBLE) * sum(pairs) OVER (PARTITION BY type, lag) / sum(pairs) OVER (PARTITION BY type) AS expected
  FROM banded)
SELECT type, band, lag, pairs, expected, pairs / expected AS ratio FROM expected WHERE band IS NOT NULL
"""
