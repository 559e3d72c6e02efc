"""Models of how crimes end, learnt from the outcome feed.

* :func:`outcome_category_model` - the distribution of a closed crime's final outcome
  given its type and district, and for every open crime the most likely final
  outcome. Learning is grouped counting; a
  district's counts are shrunk toward its type's distribution, so sparse
  combinations are not over-fitted.
* :func:`charge_outcome_model` - a logistic regression (Spark MLlib) that predicts
  from crime type, district and small statistical area whether a crime's outcomes
  will include a charge, trained on crimes with outcomes and scored on every crime.

A street row without an id is a crime of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from incident_analytics.functions.columns import canonical_text, district_from_path
from incident_analytics.operators.joins import broadcast_if_small
from incident_analytics.sources import tables

CHARGED = "Suspect charged"
# Statuses of a crime whose final outcome is still to come. No status at all counts as open too.
OPEN_STATUSES = ("Under investigation", "Awaiting court outcome")


def crimes(street: DataFrame) -> DataFrame:
    """One row per crime: ``crime_id, crime_type, districtName, lsoa_code, published_outcome``.

    The crime type is in canonical form (case and spacing variants pooled). A crime
    published more than once keeps the greatest of each attribute, so the result
    does not depend on row order. ``published_outcome`` is the closing status a street row
    carries, or NULL. Every row without an id is kept as a crime with a NULL ``crime_id``.
    """
    status = F.col("last_outcome_category")
    rows = street.select(
        "crime_id",
        canonical_text("crime_type").alias("crime_type"),
        district_from_path("source_file").alias("districtName"),
        "lsoa_code",
        F.when(~status.isin(*OPEN_STATUSES), status).alias("published_outcome"),
    )
    attributes = [F.max(c).alias(c) for c in rows.columns if c != "crime_id"]
    identified = rows.where(F.col("crime_id").isNotNull()).groupBy("crime_id").agg(*attributes)
    return identified.unionByName(rows.where(F.col("crime_id").isNull()))


def latest_statuses(outcomes: DataFrame) -> DataFrame:
    """Each crime id's latest outcome, open or final: greatest month, ties to the greatest type."""
    best = F.max(F.struct("month", "outcome_type"))
    return (
        outcomes.where(F.col("crime_id").isNotNull() & F.col("outcome_type").isNotNull())
        .groupBy("crime_id")
        .agg(best.alias("b"))
        .select("crime_id", F.col("b.outcome_type").alias("latest_outcome"))
    )


def with_final_outcomes(crimes_df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """:func:`crimes` with ``final_outcome``, which is NULL for an open crime.

    The latest row of the outcome feed decides; a crime that has none there ends as its street rows say.
    """
    latest = F.col("latest_outcome")
    final = F.when(latest.isNull(), F.col("published_outcome")).when(~latest.isin(*OPEN_STATUSES), latest)
    # Rows without an id match nothing, so they need not meet in one task of the join.
    identified = crimes_df.where(F.col("crime_id").isNotNull()).join(latest_statuses(outcomes), "crime_id", "left")
    without_id = crimes_df.where(F.col("crime_id").isNull()).withColumn("final_outcome", F.col("published_outcome"))
    return identified.withColumn("final_outcome", final).drop("latest_outcome").unionByName(without_id).drop("published_outcome")


# Prior weight, in crimes, of the crime type's outcome distribution when estimating
# a (type, district) distribution: sparse combinations lean on their type.
SMOOTHING = 50.0


def predict_final_outcome(train: DataFrame, to_score: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Most likely final outcome for each crime in ``to_score``, learnt from ``train``.

    ``train`` has ``crime_type, districtName, final_outcome``; ``to_score`` has
    ``crime_id, crime_type, districtName``. The probability of outcome o for type t
    in district d is ``(n(t,d,o) + s * P(o|t)) / (n(t,d) + s)``: the district's own
    counts shrunk toward the type's distribution with weight ``s``. A type never seen
    in training gets the most common outcome overall. Returns ``crime_id,
    crime_type, districtName, predicted_outcome, probability``.
    """
    by_type = train.groupBy("crime_type", "final_outcome").agg(F.count(F.lit(1)).alias("n_to"))
    type_total = F.sum("n_to").over(Window.partitionBy("crime_type"))
    type_dist = by_type.select("crime_type", "final_outcome", (F.col("n_to") / type_total).alias("p_to"))
    by_cell = train.groupBy("crime_type", "districtName", "final_outcome").agg(F.count(F.lit(1)).alias("n_tdo"))
    cells = to_score.select("crime_type", "districtName").distinct()
    # Candidates: every outcome seen for the type, in every (type, district) to score.
    # Bounded by types x districts x outcome kinds; the lookup is broadcast once counted.
    candidates = cells.join(broadcast_if_small(type_dist), "crime_type").join(
        by_cell, ["crime_type", "districtName", "final_outcome"], "left"
    )
    n_td = F.sum(F.coalesce("n_tdo", F.lit(0))).over(Window.partitionBy("crime_type", "districtName"))
    scored = candidates.select(
        "crime_type", "districtName", "final_outcome",
        ((F.coalesce("n_tdo", F.lit(0)) + smoothing * F.col("p_to")) / (n_td + smoothing)).alias("probability"),
    )
    best = scored.groupBy("crime_type", "districtName").agg(
        F.max(F.struct("probability", F.col("final_outcome"))).alias("b")
    ).select("crime_type", "districtName", F.col("b.final_outcome").alias("o"), F.col("b.probability").alias("p"))
    overall = train.groupBy("final_outcome").agg(F.count(F.lit(1)).alias("n"))
    top = overall.agg(F.max(F.struct("n", "final_outcome")).alias("b"))
    fallback_o = top.select("b.final_outcome").scalar()
    fallback_p = top.select(F.col("b.n") / overall.agg(F.sum("n")).scalar()).scalar()
    out = to_score.join(broadcast_if_small(best), ["crime_type", "districtName"], "left")
    return out.select(
        "crime_id", "crime_type", "districtName",
        F.coalesce("o", fallback_o).alias("predicted_outcome"),
        F.coalesce("p", fallback_p).alias("probability"),
    )


def outcome_category_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted final outcome for every open crime, learnt from the closed ones."""
    tables.ensure_checkpoint_dir(spark)
    street, outcomes = tables.read_street_table(spark, tables_dir), tables.read_outcome_table(spark, tables_dir)
    # Read many times below.
    known = with_final_outcomes(crimes(street), outcomes).checkpoint()
    return predict_final_outcome(known.where(F.col("final_outcome").isNotNull()), known.where(F.col("final_outcome").isNull()))


def charge_labels(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Crimes with at least one outcome, labelled 1.0 when any outcome is a charge."""
    per_id = (
        outcomes.where(F.col("crime_id").isNotNull())
        .groupBy("crime_id")
        .agg(F.max((F.col("outcome_type") == CHARGED).cast("double")).alias("label"))
        .na.fill(0.0, ["label"])
    )
    return crimes(street).join(per_id, "crime_id")


def fit_charge_model(labelled: DataFrame, reg: float = 0.01, iterations: int = 25):
    """An MLlib pipeline: one-hot type, district and area (empty and unseen values get their own slot), then logistic regression."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler

    cats = ["crime_type", "districtName", "lsoa_code"]
    stages = [
        SQLTransformer(statement="SELECT *, " + ", ".join(
            f"coalesce(nullif({c}, ''), '(none)') AS {c}_t" for c in cats) + " FROM __THIS__"),
        StringIndexer(inputCols=[f"{c}_t" for c in cats], outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_v" for c in cats], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=iterations),
    ]
    return Pipeline(stages=stages).fit(labelled)


def score_charges(model, crimes_df: DataFrame) -> DataFrame:
    """``crime_id, crime_type, districtName, lsoa_code, charge_probability, predicted_charge``."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(crimes_df)
    return scored.select(
        "crime_id", "crime_type", "districtName", "lsoa_code",
        vector_to_array("probability")[1].alias("charge_probability"),
        (F.col("prediction") == 1.0).alias("predicted_charge"),
    )


def charge_outcome_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each crime's outcomes will include a charge."""
    tables.ensure_checkpoint_dir(spark)
    street = tables.read_street_table(spark, tables_dir)
    outcomes = tables.read_outcome_table(spark, tables_dir)
    # Every stage of the fit reads the labelled crimes again.
    model = fit_charge_model(charge_labels(street, outcomes).checkpoint())
    return score_charges(model, crimes(street))
