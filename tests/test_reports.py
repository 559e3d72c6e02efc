"""The report job and the SQL surface on small published tables built here (made-up rows)."""

import pytest

from incident_analytics.operators import metrics
from incident_analytics.plans import reports, sql
from incident_analytics.sources.feeds import RECORD_SCHEMA


def records(spark, pairs):
    rows = [(f"id{i}", d, 51.0, -1.0, t, "None") for i, (d, t) in enumerate(pairs)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_percent_divides_before_scaling(spark):
    df = records(spark, [("a", "x")] * 23 + [("b", "x")] * 57)
    got = dict((r[0], r[1]) for r in metrics.shares(df, ["districtName"]).collect())
    assert got == {"a": 28.7, "b": 71.3}
    small = records(spark, [("a", "x")] * 9 + [("b", "x")] * 1991)
    assert dict((r[0], r[1]) for r in metrics.shares(small, ["districtName"]).collect())["a"] == 0.4


def test_empty_table(spark):
    empty = records(spark, [])
    assert [tuple(r) for r in metrics.counts(empty).collect()] == [(0,)]
    assert [tuple(r) for r in metrics.shares(empty).collect()] == [(None,)]
    assert metrics.counts(empty, ["districtName"]).count() == 0
    assert metrics.shares(empty, ["districtName"]).count() == 0


def test_ties_across_the_limit_keep_smaller_keys(spark):
    df = records(spark, [("c", "x"), ("b", "x"), ("a", "x"), ("d", "x"), ("d", "x")])
    got = [tuple(r) for r in metrics.report(df, "count", ["districtName"], "desc", 3).collect()]
    assert got == [("d", 2), ("a", 1), ("b", 1)]
    asc = [tuple(r) for r in metrics.report(df, "count", ["districtName"], "asc", 2).collect()]
    assert asc == [("a", 1), ("b", 1)]


@pytest.mark.parametrize("kwargs", [dict(kind="sum"), dict(kind="count", order="ASC"), dict(kind="count", by=["nope"])])
def test_bad_parameters_raise(spark, kwargs):
    df = records(spark, [("a", "x")])
    with pytest.raises(ValueError):
        metrics.report(df, **kwargs)


def test_json_rows_are_compact_and_keep_non_ascii(spark):
    df = records(spark, [("søndre \"q\"", "x")] * 2)
    (r,) = metrics.as_json_rows(metrics.counts(df, ["districtName"])).collect()
    assert r[0] == '{"districtName":"søndre \\"q\\"","count":2}'


def test_sql_accepts_trailing_semicolon_and_lists(spark):
    sql.register(records(spark, [("a", "x"), ("", "y")]))
    (r,) = sql.run(spark, "SELECT count(*) AS n FROM data;").collect()
    assert r.n == 2
    last = sql.run(spark, ["SELECT 1", "SELECT districtName FROM data WHERE districtName = '';"]).collect()
    assert [x[0] for x in last] == [""]
    assert spark.table("data").columns == sorted(spark.table("data").columns)


@pytest.mark.parametrize("text,statements", [
    ("SELECT 1", ["SELECT 1"]),
    (" SELECT 1 ;; \n SELECT ';', \";\", `a;b` ; ", ["SELECT 1", "SELECT ';', \";\", `a;b`"]),
    ("SELECT 'it''s; \\'; x';SELECT r'\\';SELECT 2", ["SELECT 'it''s; \\'; x'", "SELECT r'\\'", "SELECT 2"]),
    ("-- first; not a statement\nSELECT 1 -- one; '\n; /* a; /* b; */ c; */ ; SELECT 4/2-1", ["-- first; not a statement\nSELECT 1 -- one; '", "SELECT 4/2-1"]),
    ("SELECT 1; /* open; SELECT 2", ["SELECT 1"]),
    ("SELECT 1; begin SELECT 2; SELECT 3; end", ["SELECT 1", "begin SELECT 2; SELECT 3; end"]),
    (" ; -- nothing", []),
])
def test_split_statements(text, statements):
    assert sql.split_statements(text) == statements


def test_script_stops_at_the_first_statement_that_fails(spark):
    sql.register(records(spark, [("a", "x")]))
    script = "CREATE OR REPLACE TEMPORARY VIEW one AS SELECT 1 AS n; {}; CREATE OR REPLACE TEMPORARY VIEW two AS SELECT n + 1 AS n FROM one; SELECT n FROM two"
    for bad in ("SELECT nothing FROM data", "SELECT raise_error('stop') FROM data"):
        with pytest.raises(Exception, match="nothing|stop"):
            sql.run(spark, script.format(bad))
        assert not spark.catalog.tableExists("two")
    assert [r.n for r in sql.run(spark, script.format("SELECT n FROM one")).collect()] == [2]
    with pytest.raises(ValueError):
        sql.run(spark, " ; ")


def test_report_on_any_table(spark, scratch):
    rows = spark.createDataFrame([("north", None), ("north", 3), ("south", None)], "area string, level int")
    rows.write.parquet(f"{scratch}/p")
    rows.write.json(f"{scratch}/j")
    for path, format in ((f"{scratch}/p", "parquet"), (f"{scratch}/j", "json")):
        assert [tuple(r) for r in reports.run_report(spark, path, "count", ["area"], format=format).collect()] == [("north", 2), ("south", 1)]
        with pytest.raises(ValueError, match="districtName"):
            reports.run_report(spark, path, "count", ["districtName"], format=format)
    records(spark, [("a", "x")]).drop("latitude").write.json(f"{scratch}/r")
    assert reports.run_report(spark, f"{scratch}/r", "count", ["latitude"], format="json").collect()[0]["count"] == 1


def test_rollup_and_pivot(spark, scratch):
    df = records(spark, [("a", "x"), ("a", "y"), ("b", "x")])
    path = f"{scratch}/t"
    df.write.parquet(f"{path}/crime_records.parquet")
    roll = {(r[0], r[1]): r[2] for r in reports.district_type_rollup(spark, path).collect()}
    assert roll == {("a", "x"): 1, ("a", "y"): 1, ("b", "x"): 1, ("a", None): 2, ("b", None): 1, (None, None): 3}
    piv = {r.districtName: (r.x, r.y) for r in reports.type_by_district_pivot(spark, path).collect()}
    assert piv == {"a": (1, 1), "b": (1, 0)}
