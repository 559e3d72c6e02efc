"""How crimes and their outcomes relate.

Outcomes are linked to crimes only by exact id. These jobs show what the export
does not: outcomes that belong to no crime (dropped), crimes that no outcome
mentions, how many distinct outcomes crimes have (the factor by which the export
multiplies rows), outcomes dated before their crime, the delay from crime to
outcome, and each crime's ordered outcome history.

Before any crime-outcome join both sides are reduced to distinct tuples per id, so
an id shared by very many rows (a placeholder) joins a bounded number of rows:
at most its distinct months x types on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.functions.columns import district_from_path, month_index
from incident_analytics.sources import tables


def _street(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_street_table(spark, tables_dir)


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_outcome_table(spark, tables_dir)


def _street_ids(street: DataFrame) -> DataFrame:
    return street.where(F.col("crime_id").isNotNull()).select("crime_id").distinct()


def orphan_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome rows whose id matches no street crime; the export drops them."""
    o = _outcomes(spark, tables_dir).where(F.col("crime_id").isNotNull())
    ids = _street_ids(_street(spark, tables_dir))
    return o.join(ids, "crime_id", "left_anti").select("crime_id", "month", "outcome_type", "source_file")


def crimes_without_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street crime ids that no outcome row mentions."""
    o_ids = _outcomes(spark, tables_dir).where(F.col("crime_id").isNotNull()).select("crime_id").distinct()
    return _street_ids(_street(spark, tables_dir)).join(o_ids, "crime_id", "left_anti")


def outcome_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many crimes have 0, 1, 2, ... distinct (month, type) outcomes."""
    per_id = (
        _outcomes(spark, tables_dir)
        .where(F.col("crime_id").isNotNull())
        .select("crime_id", "month", "outcome_type")
        .distinct()
        .groupBy("crime_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ids = _street_ids(_street(spark, tables_dir))
    joined = ids.join(per_id, "crime_id", "left").select(F.coalesce("n", F.lit(0)).cast("int").alias("outcomes"))
    return joined.groupBy("outcomes").agg(F.count(F.lit(1)).alias("crimes"))


def crime_outcome_pairs(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Distinct ``(crime_id, crime_type, crime_month, outcome_month, outcome_type)`` with equal ids.

    Both months must be present. ``lag`` is the outcome month minus the crime month
    in calendar months.
    """
    s = (
        street.where(F.col("crime_id").isNotNull() & F.col("month").isNotNull())
        .select("crime_id", "crime_type", F.col("month").alias("crime_month"))
        .distinct()
    )
    o = (
        outcomes.where(F.col("crime_id").isNotNull() & F.col("month").isNotNull())
        .select("crime_id", F.col("month").alias("outcome_month"), "outcome_type")
        .distinct()
    )
    return s.join(o, "crime_id").withColumn(
        "lag", (month_index("outcome_month") - month_index("crime_month")).cast("int")
    )


def outcome_before_crime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes dated before the crime they belong to."""
    s = (
        _street(spark, tables_dir).where(F.col("crime_id").isNotNull() & F.col("month").isNotNull())
        .select("crime_id", F.col("month").alias("crime_month")).distinct()
    )
    o = (
        _outcomes(spark, tables_dir).where(F.col("crime_id").isNotNull() & F.col("month").isNotNull())
        .select("crime_id", F.col("month").alias("outcome_month"), "outcome_type").distinct()
    )
    return s.join(o, "crime_id").where(F.col("outcome_month") < F.col("crime_month")).select(
        "crime_id", "crime_month", "outcome_month", "outcome_type"
    )


def months_to_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of the delay in months from crime to each outcome, per crime type."""
    pairs = crime_outcome_pairs(_street(spark, tables_dir), _outcomes(spark, tables_dir))
    return pairs.groupBy("crime_type", "lag").agg(F.count(F.lit(1)).alias("pairs"))


def approx_outcome_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of months from crime to outcome, per crime type.

    ``percentile_approx`` keeps a bounded sketch per group and task (rank error
    about 1/accuracy), so no group is ever collected whole.
    """
    pairs = crime_outcome_pairs(_street(spark, tables_dir), _outcomes(spark, tables_dir))
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return pairs.groupBy("crime_type").agg(q.alias("q")).select(
        "crime_type", F.col("q")[0].cast("int").alias("median_lag"), F.col("q")[1].cast("int").alias("p90_lag")
    )


def histories(outcomes: DataFrame) -> DataFrame:
    """Per crime id, its distinct (month, type) outcomes ordered by month then type.

    The distinct step bounds each list by the number of months times types.
    """
    distinct = (
        outcomes.where(F.col("crime_id").isNotNull() & F.col("outcome_type").isNotNull())
        .select("crime_id", "month", "outcome_type")
        .distinct()
    )
    grouped = distinct.groupBy("crime_id").agg(
        F.sort_array(F.collect_list(F.struct("month", "outcome_type"))).alias("h"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    return grouped.select(
        "crime_id", F.col("h.outcome_type").alias("outcomes"), "first_month", "last_month"
    )


def outcome_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crime's ordered outcome history: ``crime_id, outcomes, first_month, last_month``."""
    return histories(_outcomes(spark, tables_dir))


def outcome_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often one outcome type directly follows another in crimes' histories."""
    h = histories(_outcomes(spark, tables_dir)).where(F.size("outcomes") > 1)
    steps = h.select(
        F.explode(
            F.arrays_zip(
                F.slice("outcomes", 1, F.size("outcomes") - 1).alias("from_type"),
                F.slice("outcomes", 2, F.size("outcomes") - 1).alias("to_type"),
            )
        ).alias("t")
    )
    return steps.groupBy(F.col("t.from_type").alias("from_type"), F.col("t.to_type").alias("to_type")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def first_outcome_lags(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``crime_id, districtName, lag``: months from a crime to its first outcome.

    A crime is an identified street crime in one district (by file name), dated by
    its earliest month there; its first outcome is the earliest month among its
    outcome rows with a type. Crimes without such an outcome are left out. Both
    sides are reduced to one row per id before they are joined.
    """
    crimes = (
        street.where(F.col("crime_id").isNotNull() & F.col("month").isNotNull())
        .groupBy("crime_id", district_from_path("source_file").alias("districtName"))
        .agg(F.min("month").alias("crime_month"))
    )
    first = (
        outcomes.where(F.col("crime_id").isNotNull() & F.col("month").isNotNull() & F.col("outcome_type").isNotNull())
        .groupBy("crime_id")
        .agg(F.min("month").alias("outcome_month"))
    )
    return crimes.join(first, "crime_id").select(
        "crime_id", "districtName", (month_index("outcome_month") - month_index("crime_month")).cast("int").alias("lag")
    )


def outcome_lag_by_district(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """How long crimes wait for their first outcome, per district: crimes, median and 90th percentile.

    The quantiles come from bounded sketches per district (rank error about
    1/accuracy), so a district holding most crimes is never collected whole.
    """
    lags = first_outcome_lags(tables.read_street_table(spark, tables_dir), tables.read_outcome_table(spark, tables_dir))
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return lags.groupBy("districtName").agg(F.count(F.lit(1)).alias("crimes"), q.alias("q")).select(
        "districtName", "crimes", F.col("q")[0].cast("int").alias("median_lag"), F.col("q")[1].cast("int").alias("p90_lag")
    )


# --------------------------------------------------------------------------- reference SQL
# The same results in plain SQL over the raw tables, for the tests.

_MONTH_INDEX = "(CAST(substr({m}, 1, 4) AS INT) * 12 + CAST(substr({m}, 6, 2) AS INT) - 1)"

ORPHAN_OUTCOMES_SQL = """
SELECT crime_id, month, outcome_type, source_file FROM outcome_reports o
WHERE crime_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM street_reports s WHERE s.crime_id = o.crime_id)
"""
CRIMES_WITHOUT_OUTCOME_SQL = """
SELECT DISTINCT crime_id FROM street_reports s
WHERE crime_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM outcome_reports o WHERE o.crime_id = s.crime_id)
"""
OUTCOME_MULTIPLICITY_SQL = """
WITH ids AS (SELECT DISTINCT crime_id FROM street_reports WHERE crime_id IS NOT NULL),
per AS (SELECT crime_id, count(*) AS n FROM (SELECT DISTINCT crime_id, month, outcome_type FROM outcome_reports
                                               WHERE crime_id IS NOT NULL) GROUP BY 1)
SELECT CAST(coalesce(per.n, 0) AS INT) AS outcomes, count(*) AS crimes
FROM ids LEFT JOIN per USING (crime_id) GROUP BY 1
"""
OUTCOME_BEFORE_CRIME_SQL = """
SELECT DISTINCT s.crime_id, s.month AS crime_month, o.month AS outcome_month, o.outcome_type
FROM street_reports s JOIN outcome_reports o ON s.crime_id = o.crime_id
WHERE o.month < s.month
"""
_PAIRS_SQL = f"""
SELECT DISTINCT s.crime_id, s.crime_type, s.month AS crime_month, o.month AS outcome_month, o.outcome_type,
       CAST({_MONTH_INDEX.format(m='o.month')} - {_MONTH_INDEX.format(m='s.month')} AS INT) AS lag
FROM street_reports s JOIN outcome_reports o ON s.crime_id = o.crime_id
WHERE s.month IS NOT NULL AND o.month IS NOT NULL
"""
MONTHS_TO_OUTCOME_SQL = f"SELECT crime_type, lag, count(*) AS pairs FROM ({_PAIRS_SQL}) GROUP BY 1, 2"
OUTCOME_HISTORY_SQL = """
SELECT crime_id, list(outcome_type ORDER BY month, outcome_type) AS outcomes,
       min(month) AS first_month, max(month) AS last_month
FROM (SELECT DISTINCT crime_id, month, outcome_type FROM outcome_reports
      WHERE crime_id IS NOT NULL AND outcome_type IS NOT NULL)
GROUP BY 1
"""
OUTCOME_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT crime_id, month, outcome_type FROM outcome_reports
           WHERE crime_id IS NOT NULL AND outcome_type IS NOT NULL),
s AS (SELECT outcome_type AS from_type,
             lead(outcome_type) OVER (PARTITION BY crime_id ORDER BY month, outcome_type) AS to_type FROM d)
SELECT from_type, to_type, count(*) AS transitions FROM s WHERE to_type IS NOT NULL GROUP BY 1, 2
"""

# The per-crime lags behind outcome_lag_by_district (the quantiles are checked by rank).
FIRST_OUTCOME_LAGS_SQL = f"""
WITH c AS (
  SELECT crime_id, regexp_extract(regexp_extract(source_file, '[^/]*$'), '^[0-9]{{4}}-[0-9]{{2}}-(.*)-street\\.csv$', 1) AS districtName,
         min(month) AS crime_month
  FROM street_reports WHERE crime_id IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2),
f AS (
  SELECT crime_id, min(month) AS outcome_month FROM outcome_reports
  WHERE crime_id IS NOT NULL AND month IS NOT NULL AND outcome_type IS NOT NULL GROUP BY 1)
SELECT c.crime_id, c.districtName,
       CAST({_MONTH_INDEX.format(m='f.outcome_month')} - {_MONTH_INDEX.format(m='c.crime_month')} AS INT) AS lag
FROM c JOIN f USING (crime_id)
"""
