"""Spatial clusters of street crimes: k-means hot spots per district and density clusters.

Both run as a short series of Spark jobs over *weighted points*: identical
coordinates are first collapsed into one point with a row count, so repeated
places (and the hot district) shrink before any iteration, and the points are
checkpointed once. Between iterations only small state moves: k-means carries its
centres (k per district), density clustering the labels of dense grid cells,
checkpointed to the shared checkpoint folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from incident_analytics.functions.columns import district_from_path, lenient_double
from incident_analytics.operators.components import connected_components
from incident_analytics.operators.joins import BROADCAST_ROWS
from incident_analytics.sources import tables



def located_points(street: DataFrame) -> DataFrame:
    """``districtName, lat, lon, w``: distinct usable coordinates with their row counts.

    Missing coordinates and the 0,0 placeholder are left out.
    """
    lat, lon = lenient_double("latitude"), lenient_double("longitude")
    pts = street.select(district_from_path("source_file").alias("districtName"), lat.alias("lat"), lon.alias("lon"))
    usable = pts.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
    return usable.groupBy("districtName", "lat", "lon").agg(F.count(F.lit(1)).alias("w"))


def _initial_centroids(points: DataFrame, k: int, cell: float) -> DataFrame:
    """The k busiest grid cells of each district, at their weighted centre."""
    cells = points.groupBy(
        "districtName", F.floor(F.col("lat") / cell).alias("cy"), F.floor(F.col("lon") / cell).alias("cx")
    ).agg(
        F.sum("w").alias("w"),
        (F.sum(F.col("lat") * F.col("w")) / F.sum("w")).alias("lat"),
        (F.sum(F.col("lon") * F.col("w")) / F.sum("w")).alias("lon"),
    )
    w = Window.partitionBy("districtName").orderBy(F.col("w").desc(), "cy", "cx")
    ranked = cells.withColumn("cluster", F.row_number().over(w) - 1).where(F.col("cluster") < k)
    return ranked.select("districtName", "cluster", "lat", "lon")


def _assign(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Each weighted point with its nearest centroid of the same district (and squared distance).

    The centroids travel as one row per district holding at most k centres, sent to
    every task (their number is checked by the caller).
    """
    centres = F.broadcast(
        centroids.groupBy("districtName").agg(F.collect_list(F.struct("cluster", "lat", "lon")).alias("centres"))
    )
    joined = points.join(centres, "districtName")

    def scored(c):
        d = (c["lat"] - F.col("lat")) ** 2 + (c["lon"] - F.col("lon")) ** 2
        return F.struct(d.alias("d"), c["cluster"].alias("cluster"))

    nearest = F.array_min(F.transform("centres", scored))
    return joined.select("districtName", "lat", "lon", "w", nearest["cluster"].alias("cluster"), nearest["d"].alias("d2"))


def kmeans_by_district(points: DataFrame, k: int = 5, tolerance: float = 1e-4, cell: float = 0.02) -> DataFrame:
    """Weighted k-means (Lloyd's iterations) run separately in every district.

    Each iteration is one distributed pass over the weighted points: every point
    finds its nearest centre of its own district, and the new centres are weighted
    means combined map-side. Only the centres - at most k per district, a table whose
    size is checked before the first pass - travel between iterations, the way
    MLlib's k-means carries its centres, so the plan does not grow with iterations.
    Iteration goes on until no centre moves by more than ``tolerance`` degrees.

    Returns ``districtName, cluster, center_lat, center_lon, rows, mean_distance``;
    ``rows`` counts street rows, and a district with fewer than k distinct places
    gets fewer clusters.
    """
    spark = points.sparkSession
    tables.ensure_checkpoint_dir(spark)
    points = points.checkpoint()
    first = _initial_centroids(points, k, cell)
    districts = first.select("districtName").distinct().count()
    if districts > BROADCAST_ROWS:
        raise ValueError(f"{districts} districts: too many centre sets to carry between iterations")
    schema = "districtName string, cluster int, lat double, lon double"
    centres = [tuple(r) for r in first.select("districtName", F.col("cluster").cast("int"), "lat", "lon").collect()]
    settled = False
    while not settled:
        assigned = _assign(points, spark.createDataFrame(centres, schema))
        moved = {
            (r[0], r[1]): (r[2], r[3])
            for r in assigned.groupBy("districtName", "cluster").agg(
                (F.sum(F.col("lat") * F.col("w")) / F.sum("w")).alias("lat"),
                (F.sum(F.col("lon") * F.col("w")) / F.sum("w")).alias("lon"),
            ).collect()
        }
        # A centre that attracted no point stays where it was.
        updated = [(d, c, *moved.get((d, c), (la, lo))) for d, c, la, lo in centres]
        settled = all(abs(x - y) <= tolerance for new, old in zip(updated, centres) for x, y in zip(new[2:], old[2:]))
        centres = updated
    final = _assign(points, spark.createDataFrame(centres, schema))
    return final.groupBy("districtName", "cluster").agg(
        (F.sum(F.col("lat") * F.col("w")) / F.sum("w")).alias("center_lat"),
        (F.sum(F.col("lon") * F.col("w")) / F.sum("w")).alias("center_lon"),
        F.sum("w").alias("rows"),
        (F.sum(F.sqrt("d2") * F.col("w")) / F.sum("w")).alias("mean_distance"),
    )


def kmeans_hotspots(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """k spatial clusters of street crimes in each district, with their sizes."""
    return kmeans_by_district(located_points(tables.read_street_table(spark, tables_dir)), k=k)


# --------------------------------------------------------------------------- density clusters

_NEIGHBOURS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]


def _neighbour_offsets():
    return F.explode(F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in _NEIGHBOURS]))


def _spread(labels: DataFrame) -> DataFrame:
    """Each labelled cell's label copied onto itself and its 8 neighbours."""
    return labels.select("cy", "cx", "label", _neighbour_offsets().alias("o")).select(
        (F.col("cy") + F.col("o.dy")).alias("cy"), (F.col("cx") + F.col("o.dx")).alias("cx"), "label"
    )


def density_cells(points: DataFrame, eps: float = 0.01, min_rows: int = 20) -> DataFrame:
    """Grid-based density clustering of weighted points (DBSCAN on ``eps``-degree cells).

    A cell with at least ``min_rows`` rows is dense. Dense cells that touch (the 8
    neighbours) form one cluster, of any shape and length: the connected components of the
    links between touching cells, found in rounds that grow with the logarithm of the longest
    chain. A sparse cell next to a dense one joins that cluster as its border; every other cell is noise
    (cluster NULL). Returns ``cell_lat, cell_lon, rows, cluster``.
    """
    tables.ensure_checkpoint_dir(points.sparkSession)
    cells = (
        points.groupBy(F.floor(F.col("lat") / eps).alias("cy"), F.floor(F.col("lon") / eps).alias("cx"))
        .agg(F.sum("w").alias("rows"))
        .checkpoint()
    )
    dense = cells.where(F.col("rows") >= min_rows).select("cy", "cx", F.struct("cy", "cx").alias("label"))
    touching = _spread(dense).join(dense.select("cy", "cx", F.col("label").alias("other")), ["cy", "cx"])
    groups = connected_components(touching, "label", "other")
    labels = dense.join(groups, F.col("label") == F.col("node"), "left").select(
        "cy", "cx", F.coalesce("component", "label").alias("label")
    )
    border = _spread(labels).groupBy("cy", "cx").agg(F.min("label").alias("near"))
    out = cells.join(labels, ["cy", "cx"], "left").join(border, ["cy", "cx"], "left")
    label = F.coalesce(F.col("label"), F.col("near"))
    cluster = F.when(label.isNotNull(), F.format_string("%d:%d", label["cy"], label["cx"]))
    return out.select(
        (F.col("cy") * eps).alias("cell_lat"), (F.col("cx") * eps).alias("cell_lon"), "rows", cluster.alias("cluster")
    )


def density_clusters(spark: SparkSession, tables_dir: str, eps: float = 0.01, min_rows: int = 20) -> DataFrame:
    """Dense clusters of crime locations of any shape; sparse, isolated cells are noise."""
    return density_cells(located_points(tables.read_street_table(spark, tables_dir)), eps, min_rows)
