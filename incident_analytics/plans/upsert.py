"""Merge a new batch of feeds into the published crime table.

The batch's export rows replace every published row of a crime the batch mentions;
all other published rows stay, and rows without an id (``'None'``) are never
matched or removed. The published table is versioned (see
:mod:`incident_analytics.sources.tables`): the merged table is written as a new
snapshot and becomes current only once that write has committed, so a stopped run
leaves the previous table readable and a restart simply writes again.

Each snapshot's name records the batch it applied, by a digest of the batch's rows.
A batch that was merged before, whatever came in between, replaces its identified
crimes again but doesn't add its rows without an id a second time. To save space,
an old snapshot's files may be deleted, but not its folder with the success marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.plans.export import EXPORT_INCIDENTS_SQL, build_export
from incident_analytics.sources import tables
from incident_analytics.sources.feeds import RECORD_COLUMNS, RECORD_SCHEMA


def merge_batch(published: DataFrame, batch_rows: DataFrame, merged_before: bool = False) -> DataFrame:
    """Batch rows plus the published rows whose id is 'None' or absent from the batch.

    With ``merged_before``, the batch's own rows without an id are left out, as the published table has them.
    """
    published, batch_rows = published.select(*RECORD_COLUMNS), batch_rows.select(*RECORD_COLUMNS)
    named = batch_rows.where("crimeId != 'None'")
    # Rows without an id are passed on as they are: joined, they would all meet in one task.
    kept = published.where("crimeId != 'None'").join(named.select("crimeId").distinct(), "crimeId", "left_anti").select(*RECORD_COLUMNS)
    return (named if merged_before else batch_rows).unionByName(kept).unionByName(published.where("crimeId = 'None'"))


def upsert(
    spark: SparkSession,
    published: DataFrame,
    street: DataFrame,
    outcomes: DataFrame,
    root: str,
    batch_tag: str,
) -> DataFrame:
    """Apply one batch to the versioned table at ``root``, starting from ``published``.

    When ``root`` already has a committed snapshot, that snapshot is the published
    table and ``published`` is ignored. Returns the current table after the merge.
    """
    done = {tag for _, tag, committed in tables.list_snapshots(spark, root) if committed}
    current = tables.current_snapshot(spark, root)
    if current is not None:
        path, tag = current
        if tag == batch_tag:
            return spark.read.schema(RECORD_SCHEMA).parquet(path)
        published = spark.read.schema(RECORD_SCHEMA).parquet(path)
    merged = merge_batch(published, build_export(street, outcomes), merged_before=batch_tag in done)
    path = tables.write_snapshot(merged, root, batch_tag)
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def monthly_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the feeds in ``tables_dir`` into its published table (``crime_records``)."""
    street = tables.read_street_table(spark, tables_dir)
    outcomes = tables.read_outcome_table(spark, tables_dir)
    published = tables.read_records_table(spark, tables_dir)
    # A changed published table is a new start; a merged copy of the old one would hide its rows.
    root = root or tables.job_dir(spark, "published", tables_dir, tables.input_fingerprint(spark, [published]))
    tables.check_output_location(root, [tables_dir])
    return upsert(spark, published, street, outcomes, root, tables.row_fingerprint([street, outcomes]))


# --------------------------------------------------------------------------- reference SQL
# The merge in plain SQL over the raw tables and ``crime_records``, for the tests.

MONTHLY_UPSERT_SQL = f"""
WITH e AS ({EXPORT_INCIDENTS_SQL})
SELECT crimeId, districtName, latitude, longitude, crimeType, lastOutcome FROM e
UNION ALL
SELECT crimeId, districtName, latitude, longitude, crimeType, lastOutcome FROM crime_records c
WHERE c.crimeId = 'None' OR NOT EXISTS (SELECT 1 FROM e WHERE e.crimeId = c.crimeId)
"""
