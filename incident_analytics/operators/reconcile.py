"""Reconcile crimes with their outcomes.

A crime row is paired with every outcome row whose id equals its id exactly (a NULL
id matches nothing). A non-NULL outcome type replaces the crime's ``lastOutcome``.
With ``keep="all"`` a crime with k outcomes becomes k rows, which is how the
published table has always been built; ``keep="latest"`` first reduces the outcomes
to one per id (greatest month, then greatest type), so crime rows are never
multiplied.

Skew: crimes without an id (about a fifth of all rows) can never match, but a plain
equi-join would still hash every one of them to the same reducer. They are spread
over :data:`NULL_SPREAD` buckets by a second join key that is always 0 on the
outcome side, which leaves the result unchanged. A single hot non-NULL id is left
to adaptive execution's skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_SPREAD = 1 << 20
KEEP_MODES = ("all", "latest")


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """One outcome per crime id: greatest month (text order), ties to the greatest type.

    Outcomes without an id or a type are ignored. ``max`` over a struct is combined
    map-side, so a crime id with very many outcomes costs no more than any other.
    """
    best = F.max(F.struct(F.col("month"), F.col("outcomeType"))).alias("_best")
    return (
        outcomes.where(F.col("crimeId").isNotNull() & F.col("outcomeType").isNotNull())
        .groupBy("crimeId")
        .agg(best)
        .select("crimeId", F.col("_best.outcomeType").alias("outcomeType"), F.col("_best.month").alias("month"))
    )


def pair_outcomes(incidents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Left outer join of crime records with ``(crimeId, outcomeType)`` rows.

    Returns the crime columns plus ``outcomeType`` (NULL for a crime with no match).
    Repeated rows on either side multiply; outcomes with no crime are dropped.
    """
    crime_cols = incidents.columns
    spread = F.when(
        F.col("crimeId").isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in crime_cols]), F.lit(NULL_SPREAD))
    ).otherwise(F.lit(0))
    left = incidents.withColumn("_spread", spread)
    # Always 0, written as ``x mod 1`` so that the optimizer cannot fold it into a
    # constant and drop it from the join keys.
    right = outcomes.select(
        F.col("crimeId").alias("_oid"),
        F.col("outcomeType"),
        F.pmod(F.xxhash64(F.col("crimeId")), F.lit(1)).alias("_ospread"),
    )
    joined = left.join(
        right,
        (left["crimeId"] == right["_oid"]) & (left["_spread"] == right["_ospread"]),
        "left",
    )
    return joined.select(*[left[c] for c in crime_cols], right["outcomeType"])


def apply_outcomes(incidents: DataFrame, outcomes: DataFrame, keep: str = "all") -> DataFrame:
    """Crime records with each matching outcome applied to ``lastOutcome``.

    ``outcomes`` needs ``crimeId`` and ``outcomeType`` (and ``month`` for
    ``keep="latest"``).
    """
    if keep not in KEEP_MODES:
        raise ValueError(f"keep must be one of {KEEP_MODES}, got {keep!r}")
    if keep == "latest":
        outcomes = latest_outcomes(outcomes)
    paired = pair_outcomes(incidents, outcomes.select("crimeId", "outcomeType"))
    return paired.withColumn("lastOutcome", F.coalesce(F.col("outcomeType"), F.col("lastOutcome"))).drop(
        "outcomeType"
    )


def fill_missing(df: DataFrame, value: str = "None") -> DataFrame:
    """NULL becomes ``value`` in string columns; numeric columns keep their NULLs."""
    return df.na.fill(value)
