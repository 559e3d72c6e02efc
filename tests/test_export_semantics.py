"""The export's rules, each checked on a few rows built here (all values made up)."""

import pytest
from pyspark.sql import functions as F

from builders import outcome_row, outcomes, street, street_row, write_tables
from incident_analytics.functions.columns import district_from_path
from incident_analytics.operators.schema_check import SchemaMismatch, conforms, require
from incident_analytics.plans import export as export_plans
from incident_analytics.plans.export import build_export
from incident_analytics.sources import tables
from incident_analytics.sources.feeds import STREET_REQUIRED


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_every_outcome_multiplies_and_latest_keeps_one(spark):
    s = street(spark, [street_row("c1", outcome="Under investigation")])
    o = outcomes(spark, [outcome_row("c1", "Suspect charged", "2018-10"), outcome_row("c1", "Offender fined", "2018-12")])
    assert [r.lastOutcome for r in build_export(s, o).collect()] in (
        ["Suspect charged", "Offender fined"], ["Offender fined", "Suspect charged"])
    latest = build_export(s, o, keep="latest").collect()
    assert [r.lastOutcome for r in latest] == ["Offender fined"]


def test_latest_ties_go_to_greatest_type_and_null_types_are_ignored(spark):
    s = street(spark, [street_row("c1", outcome="Open"), street_row("c1", outcome="Open")])
    o = outcomes(spark, [outcome_row("c1", "A", "2019-01"), outcome_row("c1", "B", "2019-01"),
                         outcome_row("c1", None, "2019-05"), outcome_row(None, "Z", "2019-06")])
    got = [r.lastOutcome for r in build_export(s, o, keep="latest").collect()]
    assert got == ["B", "B"]


def test_null_ids_never_match_and_strings_are_filled(spark):
    s = street(spark, [street_row(None, lat=None, lon=None, ctype=None, outcome=None)])
    o = outcomes(spark, [outcome_row(None, "Suspect charged")])
    (r,) = build_export(s, o).collect()
    assert (r.crimeId, r.latitude, r.longitude, r.crimeType, r.lastOutcome) == ("None", None, None, "None", "None")


def test_outcome_with_null_type_keeps_own_value_and_orphans_are_dropped(spark):
    s = street(spark, [street_row("c1", outcome="Under investigation"), street_row("c2", outcome=None)])
    o = outcomes(spark, [outcome_row("c1", None), outcome_row("zz", "Suspect charged")])
    got = {(r.crimeId, r.lastOutcome) for r in build_export(s, o).collect()}
    assert got == {("c1", "Under investigation"), ("c2", "None")}


def test_ids_compare_exactly(spark):
    s = street(spark, [street_row(" c1"), street_row("C1"), street_row("c1")])
    o = outcomes(spark, [outcome_row("c1", "Suspect charged")])
    got = sorted((r.crimeId, r.lastOutcome) for r in build_export(s, o).collect())
    assert got == [(" c1", "None"), ("C1", "None"), ("c1", "Suspect charged")]


@pytest.mark.parametrize("path,district", [
    ("extract-1/2018-05-east-orwin-street.csv", "east-orwin"),
    ("dump-2019-02-11/2018-09-velmoor-metropolitan-street.csv", "velmoor-metropolitan"),
    ("dump-2019-02-11/unknown-street.csv", ""),
    ("2018-09-kelmoor-street.csv", "kelmoor"),
    ("extract-1/2018-09-kelmoor-outcomes.csv", ""),
    ("a/2018-9-kelmoor-street.csv", ""),
])
def test_district_comes_from_the_file_name_only(spark, path, district):
    (r,) = spark.createDataFrame([(path,)], "p string").select(district_from_path("p")).collect()
    assert r[0] == district


def test_coordinates_keep_their_order_and_bad_text_fails(spark):
    s = street(spark, [street_row("c1", lat="52.250000", lon="-1.750000")])
    (r,) = build_export(s, outcomes(spark, [])).collect()
    assert (r.latitude, r.longitude) == (52.25, -1.75)
    bad = street(spark, [street_row("c1", lat="abc")])
    with pytest.raises(Exception, match="latitude is not a number"):
        build_export(bad, outcomes(spark, [])).collect()


def test_schema_check_names_missing_columns_and_ignores_extras(spark):
    df = street(spark, [street_row("c1")]).withColumnRenamed("crime_type", "Crime_Type")
    with pytest.raises(SchemaMismatch, match="crime_type"):
        require(df, STREET_REQUIRED)
    ok = street(spark, [street_row("c1")]).withColumn("extra", F.lit("x"))
    assert conforms(ok, STREET_REQUIRED)
    retyped = ok.withColumn("latitude", ok.latitude.cast("double"))
    assert conforms(retyped, STREET_REQUIRED) and not conforms(retyped, STREET_REQUIRED, check_types=True)


def test_export_refuses_output_inside_input_and_rerun_gives_same_table(spark, scratch):
    folder = write_tables(spark, f"{scratch}/feeds", [street_row("c1"), street_row(None)],
                          [outcome_row("c1", "Suspect charged")])
    with pytest.raises(ValueError, match="overlaps"):
        export_plans.export_tables(spark, folder, out=f"{folder}/published")
    with pytest.raises(ValueError, match="overlaps"):
        export_plans.export_tables(spark, folder, out=folder)
    first = rows(export_plans.export_tables(spark, folder, out=f"{scratch}/out"))
    second = rows(export_plans.export_tables(spark, folder, out=f"{scratch}/out"))
    assert first == second and len(first) == 2


def test_json_export_keeps_all_null_columns_and_orders_alphabetically(spark, scratch):
    folder = write_tables(spark, f"{scratch}/feeds", [street_row("c1", lat=None, lon=None)], [])
    back = export_plans.export_tables(spark, folder, out=f"{scratch}/json", format="json")
    assert back.columns == ["crimeId", "crimeType", "districtName", "lastOutcome", "latitude", "longitude"]
    (r,) = back.collect()
    assert r.latitude is None and r.crimeId == "c1"


def test_json_round_trip_keeps_doubles_exact(spark, scratch):
    values = ["51.123457", "-0.000001", "0.1", "55.999999"]
    folder = write_tables(spark, f"{scratch}/feeds", [street_row(f"c{i}", lat=v, lon=v) for i, v in enumerate(values)], [])
    back = export_plans.export_tables(spark, folder, out=f"{scratch}/json", format="json")
    assert sorted(r.latitude for r in back.collect()) == sorted(float(v) for v in values)


def test_missing_required_column_fails_before_writing(spark, scratch):
    folder = f"{scratch}/feeds"
    street(spark, [street_row("c1")]).drop("last_outcome_category").write.parquet(f"{folder}/street_reports.parquet")
    outcomes(spark, []).write.parquet(f"{folder}/outcome_reports.parquet")
    with pytest.raises(SchemaMismatch, match="last_outcome_category"):
        export_plans.export_tables(spark, folder, out=f"{scratch}/out")
    fs, path = tables.filesystem(spark, f"{scratch}/out")
    assert not fs.exists(path)


def test_null_crime_ids_are_spread_over_join_keys(spark):
    s = street(spark, [street_row(None)])
    plan = build_export(s, outcomes(spark, []))._jdf.queryExecution().optimizedPlan().toString()
    assert "_spread" in plan and "_ospread" in plan


def test_bad_coordinate_fails_even_without_ansi_mode(spark):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        bad = street(spark, [street_row("c1", lon="12,5")])
        with pytest.raises(Exception, match="longitude is not a number"):
            build_export(bad, outcomes(spark, [])).collect()
        ok = street(spark, [street_row("c1", lat=" 51.5 ", lon=None)])
        (r,) = build_export(ok, outcomes(spark, [])).collect()
        assert r.latitude == 51.5 and r.longitude is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
