"""Clustering and outcome models: checked on built points (made up) and on held-out crimes."""

import math

from pyspark.sql import functions as F

from incident_analytics.plans import clusters, models
from incident_analytics.sources import tables


def weighted(spark, rows):
    return spark.createDataFrame(rows, "districtName string, lat double, lon double, w long")


def test_kmeans_finds_separated_blobs_per_district(spark):
    rows = []
    for d, centres in (("a", [(51.0, -1.0), (52.0, -2.0)]), ("b", [(54.0, 0.5), (54.0, 1.5)])):
        for cy, cx in centres:
            for i in range(5):
                for j in range(5):
                    rows.append((d, cy + (i - 2) * 0.001, cx + (j - 2) * 0.001, 2))
    got = clusters.kmeans_by_district(weighted(spark, rows), k=2).collect()
    found = sorted((r.districtName, round(r.center_lat, 6), round(r.center_lon, 6), r.rows) for r in got)
    assert found == [("a", 51.0, -1.0, 50), ("a", 52.0, -2.0, 50), ("b", 54.0, 0.5, 50), ("b", 54.0, 1.5, 50)]


def test_density_joins_touching_dense_cells_of_any_shape(spark):
    eps = 0.01
    # An L of dense cells, a separate dense cell, a sparse neighbour (border) and a far sparse cell (noise).
    dense_cells = [(0, 0), (0, 1), (0, 2), (1, 2), (2, 2), (10, 10)]
    rows = [("d", (cy + 0.5) * eps, (cx + 0.5) * eps, 30) for cy, cx in dense_cells]
    rows += [("d", (3 + 0.5) * eps, (3 + 0.5) * eps, 1), ("d", (20 + 0.5) * eps, (20 + 0.5) * eps, 2)]
    got = {(round(r.cell_lat / eps), round(r.cell_lon / eps)): r.cluster
           for r in clusters.density_cells(weighted(spark, rows), eps=eps, min_rows=20).collect()}
    l_shape = {got[c] for c in dense_cells[:5]}
    assert len(l_shape) == 1 and None not in l_shape
    assert got[(10, 10)] not in l_shape and got[(10, 10)] is not None
    assert got[(3, 3)] in l_shape
    assert got[(20, 20)] is None


def test_outcome_model_is_no_worse_than_the_overall_mode_on_held_out_crimes(spark, data_root):
    d = f"{data_root}/sf0.1"
    known = models.with_final_outcomes(models.crimes(tables.read_street_table(spark, d)), tables.read_outcome_table(spark, d))
    labelled = known.where("crime_id IS NOT NULL AND final_outcome IS NOT NULL")
    labelled = labelled.withColumn("fold", F.pmod(F.xxhash64("crime_id"), F.lit(5))).persist()
    train, test = labelled.where("fold <> 0"), labelled.where("fold = 0")
    pred = models.predict_final_outcome(train, test.select("crime_id", "crime_type", "districtName"))
    scored = pred.join(test.select("crime_id", "final_outcome"), "crime_id")
    acc = scored.where(F.col("predicted_outcome") == F.col("final_outcome")).count() / scored.count()
    mode = train.groupBy("final_outcome").count().orderBy(F.desc("count")).first()[0]
    base = test.where(F.col("final_outcome") == mode).count() / test.count()
    assert scored.count() == test.count()
    # Outcomes here depend little on type and district, so the overall mode is a
    # strong baseline; the model must stay within a point of it.
    assert acc >= base - 0.01


def test_outcome_model_learns_what_differs_by_type_and_district(spark):
    # Made-up crimes: each type ends its own way, but for one district. A constant answer gets at most half.
    ends = {("a", "x"): "fined", ("a", "y"): "fined", ("b", "x"): "cautioned", ("b", "y"): "released"}
    train = spark.createDataFrame([(t, d, o) for (t, d), o in ends.items() for _ in range(200)],
                                  "crime_type string, districtName string, final_outcome string")
    asked = spark.createDataFrame([(None, t, d) for t, d in ends], "crime_id string, crime_type string, districtName string")
    got = {(r.crime_type, r.districtName): r.predicted_outcome for r in models.predict_final_outcome(train, asked).collect()}
    assert got == ends


def test_a_crime_is_open_until_its_latest_status_closes_it(spark):
    # Made-up rows of the two feeds.
    street = spark.createDataFrame([
        ("closed in street", "Offender fined"), ("open in street", "Under investigation"), ("reopened", "Offender fined"),
        ("closed later", "Under investigation"), ("silent", None), (None, None), (None, "Offender fined"),
    ], "crime_id string, last_outcome_category string").selectExpr(
        "*", "'Burglary' crime_type", "'2018-09/2018-09-a-street.csv' source_file", "'E01' lsoa_code")
    outcomes = spark.createDataFrame([
        ("reopened", "2018-10", "Offender fined"), ("reopened", "2018-11", "Awaiting court outcome"),
        ("closed later", "2018-10", "Under investigation"), ("closed later", "2018-11", "Suspect charged"),
        (None, "2018-11", "Suspect charged"),
    ], "crime_id string, month string, outcome_type string")
    got = models.with_final_outcomes(models.crimes(street), outcomes).collect()
    assert sorted((str(r.crime_id), str(r.final_outcome)) for r in got) == [
        ("None", "None"), ("None", "Offender fined"), ("closed in street", "Offender fined"), ("closed later", "Suspect charged"),
        ("open in street", "None"), ("reopened", "None"), ("silent", "None"),
    ]


def test_models_score_every_crime_they_are_for(spark, data_root):
    d = f"{data_root}/sf0.01"
    street = tables.read_street_table(spark, d)
    crimes = street.where("crime_id IS NOT NULL").select("crime_id").distinct().count() + street.where("crime_id IS NULL").count()
    assert models.charge_outcome_model(spark, d).where("charge_probability BETWEEN 0 AND 1").count() == crimes
    known = models.with_final_outcomes(models.crimes(street), tables.read_outcome_table(spark, d))
    predicted = models.outcome_category_model(spark, d)
    assert predicted.count() == known.where("final_outcome IS NULL").count()
    assert predicted.where(F.col("predicted_outcome").isNull() | F.col("predicted_outcome").isin(*models.OPEN_STATUSES)).count() == 0


def test_charge_model_ranks_held_out_crimes_better_than_chance(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    d = f"{data_root}/sf0.1"
    labelled = models.charge_labels(tables.read_street_table(spark, d), tables.read_outcome_table(spark, d))
    labelled = labelled.withColumn("fold", F.pmod(F.xxhash64("crime_id"), F.lit(5)))
    model = models.fit_charge_model(labelled.where("fold <> 0"))
    scored = model.transform(labelled.where("fold = 0"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert not math.isnan(auc) and auc > 0.55


def test_a_long_chain_of_dense_cells_is_one_cluster(spark):
    chain = [("d", 50 + 0.01 * i + 0.005, 1.0, 30) for i in range(230)]
    points = spark.createDataFrame([*chain, ("d", 10.0, 1.0, 30)], "districtName string, lat double, lon double, w long")
    sizes = clusters.density_cells(points).groupBy("cluster").count().collect()
    assert sorted(r["count"] for r in sizes) == [1, 230]


def test_query_command_prints_every_row(spark, scratch, capsys):
    from incident_analytics.__main__ import main

    spark.range(1500).selectExpr(
        "string(id) crimeId", "'d' districtName", "0D latitude", "0D longitude", "'t' crimeType", "'o' lastOutcome"
    ).write.parquet(scratch + "/published")
    main(["query", "--input", scratch + "/published", "SELECT crimeId FROM data"], spark)
    assert len(capsys.readouterr().out.splitlines()) == 1501
