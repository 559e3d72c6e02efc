"""Quarantine splits every input row into exactly one of two tables; the report job checks its parameters."""

import pytest

from incident_analytics.plans import quality, reports
from incident_analytics.sources import tables


def test_quarantine_keeps_every_row_exactly_once(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.01"
    out = f"{scratch}/quarantine"
    report = quality.quarantine_bad_headers(spark, tables_dir, out=out)
    for feed, name in (("street", tables.STREET_TABLE), ("outcomes", tables.OUTCOME_TABLE)):
        source = tables.read_named(spark, tables_dir, name)
        accepted = spark.read.parquet(f"{out}/{feed}/status=accepted")
        quarantined = spark.read.parquet(f"{out}/{feed}/status=quarantined")
        assert accepted.count() + quarantined.count() == source.count()
        # As multisets, accepted plus quarantined rows are the input rows.
        both = accepted.unionByName(quarantined)
        assert both.exceptAll(source).count() == 0 and source.exceptAll(both).count() == 0
    reported = sum(r.rows for r in report.collect())
    q = sum(spark.read.parquet(f"{out}/{f}/status=quarantined").count() for f in ("street", "outcomes"))
    assert reported == q > 0


def test_quarantine_refuses_output_in_input(spark, data_root):
    with pytest.raises(ValueError):
        quality.quarantine_bad_headers(spark, f"{data_root}/sf0.01", out=f"{data_root}/sf0.01/quarantine")


def test_report_job_defaults_and_rejections(spark, data_root):
    path = tables.table_path(f"{data_root}/sf0.01", tables.RECORDS_TABLE)
    default = reports.run_report(spark, path, "count", ["districtName"])
    assert default.count() == min(20, default.count()) and default.columns == ["districtName", "count"]
    counts = [r["count"] for r in default.collect()]
    assert counts == sorted(counts, reverse=True)
    for bad in (dict(kind="total"), dict(kind="count", order="up"), dict(kind="count", by=["district"])):
        with pytest.raises(ValueError):
            reports.run_report(spark, path, **bad)
