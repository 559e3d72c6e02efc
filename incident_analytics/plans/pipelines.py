"""End-to-end runs: export the feeds, then report on what was exported.

This is how the two jobs are used together: the export writes the published table
once, and reports and SQL then read that table (never the raw feeds again).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from incident_analytics.operators import metrics
from incident_analytics.plans.export import EXPORT_INCIDENTS_SQL, export_tables
from incident_analytics.sources import tables


def export_and_report(
    spark: SparkSession,
    tables_dir: str,
    kind: str = "count",
    by: Sequence[str] = ("districtName",),
    order: str = "desc",
    limit: int | None = 10,
    format: str = "parquet",
) -> DataFrame:
    """Export the raw tables in ``tables_dir`` and run one report on the result."""
    out = tables.job_dir(spark, "export_and_report", tables_dir)
    published = export_tables(spark, tables_dir, out=out, format=format)
    return metrics.report(published, kind, by, order, limit)


def top_districts_from_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ten districts have the most crime rows, starting from the raw feeds."""
    return export_and_report(spark, tables_dir)


# --------------------------------------------------------------------------- reference SQL
# The same result in plain SQL over the raw tables, for the tests.

TOP_DISTRICTS_FROM_FEEDS_SQL = f"""
SELECT districtName, count(*) AS count FROM ({EXPORT_INCIDENTS_SQL})
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10
"""
