"""Physical plan shapes the jobs rely on for scale."""

from incident_analytics.plans import export, places, quality, reports


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_prune_columns_and_use_top_k(spark, data_root):
    p = plan(reports.kpi_top_districts(spark, f"{data_root}/sf0.01"))
    assert "TakeOrderedAndProject" in p
    assert "ReadSchema: struct<districtName:string>" in p
    assert "PythonUDF" not in p and "BatchEvalPython" not in p


def test_counts_combine_map_side(spark, data_root):
    p = plan(quality.force_mismatch(spark, f"{data_root}/sf0.01"))
    assert "partial_count" in p
    assert "PushedFilters: [IsNotNull(reported_by), IsNotNull(falls_within)" in p


def test_top_places_limit_rows_before_the_shuffle(spark, data_root):
    df = places.top_locations_per_district(spark, f"{data_root}/sf0.01")
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def test_export_reads_only_needed_columns(spark, data_root):
    df = export.build_export(
        spark.read.parquet(f"{data_root}/sf0.01/street_reports.parquet"),
        spark.read.parquet(f"{data_root}/sf0.01/outcome_reports.parquet"),
    )
    p = plan(df)
    assert "context" not in p.split("ReadSchema")[1].split("\n")[0]
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
