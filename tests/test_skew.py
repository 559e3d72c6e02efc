"""A crime id carried by a third of all rows: its join partition is split, not run as one task."""

from pyspark.sql import functions as F

from builders import outcome_row, outcomes, street, street_row
from incident_analytics.plans.export import build_export


def test_hot_id_join_partition_is_split_by_adaptive_execution(spark):
    # Made-up feeds: a placeholder id on a third of the street rows, plus id-less rows.
    hot = [street_row("placeholder", lat=f"51.{i:06d}") for i in range(3000)]
    rest = [street_row(f"id{i}", lat=f"52.{i:06d}") for i in range(5000)] + [street_row(None)] * 1000
    s = street(spark, hot + rest).repartition(16)
    o = outcomes(spark, [outcome_row("placeholder", "Status unknown")] + [outcome_row(f"id{i}", "Charged") for i in range(0, 5000, 2)])
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        df = build_export(s, o)
        rows = df.groupBy("crimeId").agg(F.count(F.lit(1)).alias("n")).collect()
        counts = {r.crimeId: r.n for r in rows}
        assert counts["placeholder"] == 3000 and counts["None"] == 1000 and sum(counts.values()) == 9000
        df.collect()
        final_plan = df._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in final_plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
