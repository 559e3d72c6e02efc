"""Keep the published crime table current while street and outcome rows stream in.

Both feeds are read as one stream (their union, tagged by kind). Each micro-batch:

1. lands its raw rows under ``<out>/landing/batch=<id>``, partitioned by feed kind
   and by a hash bucket of the crime id (rows without an id are spread over the
   buckets by their content; they never match anything). A replayed batch rewrites
   the same folder, so landing is idempotent;
2. recomputes the export for the buckets the batch touched, from everything landed
   so far in those buckets, and replaces exactly those buckets of
   ``<out>/table`` (dynamic partition overwrite).

A crime's rows depend only on the street and outcome rows with its id, which all
live in one bucket, so the table always equals a full export of the rows consumed
so far - whatever the arrival order, including outcomes that arrive before their
crime or long after it. Work per batch is proportional to the touched buckets, not
to the whole history. The table is readable while the stream runs; a bucket being
replaced may briefly show its previous contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from incident_analytics.operators.reconcile import apply_outcomes, fill_missing
from incident_analytics.sources import tables
from incident_analytics.sources.feeds import (
    OUTCOME_REQUIRED,
    OUTCOME_SCHEMA,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    STREET_REQUIRED,
    STREET_SCHEMA,
    to_incidents,
    to_outcomes,
)
from incident_analytics.streaming.feeds import read_stream, run_until_consumed

DEFAULT_BUCKETS = 64

# Columns of the combined stream: every street column plus the outcome type.
_COMBINED = [f.name for f in STREET_SCHEMA.fields] + ["outcome_type"]


def _bucket(buckets: int):
    content = F.xxhash64(*[F.col(c) for c in _COMBINED])
    key = F.when(F.col("crime_id").isNotNull(), F.xxhash64(F.col("crime_id"))).otherwise(content)
    return F.pmod(key, F.lit(buckets)).cast("int")


def combined_feeds(street: DataFrame, outcomes: DataFrame, buckets: int) -> DataFrame:
    """Street and outcome rows in one frame: ``kind``, ``bucket`` and the union of columns.

    Outcomes without an id can never match a crime and are left out.
    """
    s = street.select(*[F.col(c) for c in STREET_SCHEMA.fieldNames()], F.lit(None).cast("string").alias("outcome_type"))
    o = outcomes.where(F.col("crime_id").isNotNull()).select(
        *[(F.col(c) if c in OUTCOME_SCHEMA.fieldNames() else F.lit(None).cast("string")).alias(c) for c in _COMBINED]
    )
    both = s.withColumn("kind", F.lit("street")).unionByName(o.withColumn("kind", F.lit("outcome")))
    return both.withColumn("bucket", _bucket(buckets))


def export_buckets(landed: DataFrame) -> DataFrame:
    """Export rows, with their ``bucket``, from landed rows of some buckets."""
    street = landed.where(F.col("kind") == "street")
    outcomes = landed.where(F.col("kind") == "outcome")
    incidents = to_incidents(street, extra=("bucket",))
    typed = to_outcomes(outcomes)
    return fill_missing(apply_outcomes(incidents, typed)).select(*RECORD_COLUMNS, "bucket")


def _apply_batch(out: str):
    landing, table = f"{out}/landing", f"{out}/table"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed_now = f"{landing}/batch={batch_id}"
        batch.write.mode("overwrite").partitionBy("kind", "bucket").parquet(landed_now)
        # The touched buckets, read from the landed batch's partition column (the
        # source files are not read twice); at most the bucket count, a bounded list.
        touched = [r[0] for r in spark.read.parquet(landed_now).select("bucket").distinct().collect()]
        if not touched:
            return
        landed = spark.read.parquet(landing).where(F.col("bucket").isin(touched)).drop("batch")
        rows = export_buckets(landed)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(table)
        )

    return apply


def start_export_stream(
    spark: SparkSession,
    street_path: str,
    outcome_path: str,
    out: str,
    buckets: int = DEFAULT_BUCKETS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming export; both feeds' required columns are checked first."""
    street = read_stream(spark, street_path, STREET_SCHEMA, STREET_REQUIRED, "street feed", max_files_per_trigger)
    outcomes = read_stream(spark, outcome_path, OUTCOME_SCHEMA, OUTCOME_REQUIRED, "outcome feed", max_files_per_trigger)
    combined = combined_feeds(street, outcomes, buckets)
    return (
        combined.writeStream.option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(_apply_batch(out))
        .start()
    )


def read_published(spark: SparkSession, out: str) -> DataFrame:
    """The streamed table as it stands (empty before the first batch)."""
    fs, p = tables.filesystem(spark, f"{out}/table")
    if not fs.exists(p):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{out}/table").select(*RECORD_COLUMNS)


def stream_export_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published crime table kept current from the two feeds read as streams."""
    out = tables.resumable_dir(spark, "stream_export", tables_dir, [tables.STREET_TABLE, tables.OUTCOME_TABLE])
    street = tables.table_path(tables_dir, tables.STREET_TABLE)
    outcomes = tables.table_path(tables_dir, tables.OUTCOME_TABLE)
    tables.check_output_location(out, [tables_dir])
    run_until_consumed(start_export_stream(spark, street, outcomes, out))
    return read_published(spark, out)
