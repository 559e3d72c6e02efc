"""Sketches and samples checked against brute-force answers on the shared tables."""

import math
import re

import support
from incident_analytics.plans import estimates, export, outcomes

DISTRICT = export.DISTRICT_SQL


def test_approx_distinct_within_five_percent_and_exact_when_small(spark, data_root):
    for size in ("sf0.001", "sf0.01", "odd", "sf0.1"):
        tables_dir = f"{data_root}/{size}"
        approx = dict(support.rows_of(estimates.approx_distinct_crimes(spark, tables_dir)))
        exact = dict(support.duck(tables_dir).execute(
            f"SELECT {DISTRICT}, count(DISTINCT crime_id) FROM street_reports WHERE crime_id IS NOT NULL GROUP BY 1"
        ).fetchall())
        assert approx.keys() == exact.keys()
        for k, n in exact.items():
            assert approx[k] == n if n <= 100 else abs(approx[k] - n) <= 0.05 * n


def test_approx_distinct_on_small_built_rows(spark):
    rows = [("a", f"id{i}") for i in range(100)] + [("a", "id1")] * 5 + [("b", None), ("b", "x")]
    df = spark.createDataFrame(rows, "d string, v string")
    got = dict(support.rows_of(estimates.approx_distinct(df, "d", "v")))
    assert got == {"a": 100, "b": 1}


def _acceptable(values, q, got):
    """``got`` is a q-quantile of ``values`` up to 0.01 in rank: the share of values below it is
    at most q + 0.01 and the share at or below it at least q - 0.01."""
    n = len(values)
    below = sum(v < got for v in values) / n
    at_or_below = sum(v <= got for v in values) / n
    return below <= q + 0.01 and at_or_below >= q - 0.01


def test_lag_quantiles_rank_within_one_percent(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    pairs = support.duck(tables_dir).execute(
        f"SELECT crime_type, lag FROM ({outcomes._PAIRS_SQL})").fetchall()
    by_type = {}
    for t, lag in pairs:
        by_type.setdefault(t, []).append(lag)
    got = {r[0]: r[1:] for r in support.rows_of(outcomes.approx_outcome_lag_quantiles(spark, tables_dir))}
    assert got.keys() == by_type.keys()
    for t, lags in by_type.items():
        assert _acceptable(lags, 0.5, got[t][0])
        assert _acceptable(lags, 0.9, got[t][1])


def test_heavy_hitters_include_and_exclude(spark, data_root):
    for size in ("sf0.01", "sf0.1"):
        tables_dir = f"{data_root}/{size}"
        con = support.duck(tables_dir)
        total = con.execute("SELECT count(*) FROM street_reports").fetchall()[0][0]
        exact = dict(con.execute(
            "SELECT location, count(*) FROM street_reports WHERE location IS NOT NULL GROUP BY 1").fetchall())
        got = dict(support.rows_of(estimates.approx_top_locations(spark, tables_dir)))
        assert all(k in got for k, n in exact.items() if n >= 0.005 * total)
        assert all(exact[k] >= 0.004 * total for k in got)
        assert all(abs(got[k] - exact[k]) <= 0.001 * total for k in got)


def test_heavy_hitters_on_built_rows(spark):
    rows = [("hot",)] * 3000 + [("warm",)] * 600 + [(f"cold{i}",) for i in range(6300)] + [(None,)] * 100
    df = spark.createDataFrame(rows, "location string")
    got = dict(support.rows_of(estimates.heavy_hitters(df, "location", share=0.05)))
    assert got == {"hot": 3000, "warm": 600}


def test_stratified_sample_counts_per_district(spark, data_root):
    for size in ("sf0.1", "odd"):
        _check_stratified(spark, f"{data_root}/{size}")


def _check_stratified(spark, tables_dir):
    con = support.duck(tables_dir)
    sizes = dict(con.execute(f"SELECT {DISTRICT}, count(*) FROM street_reports GROUP BY 1").fetchall())
    sample = estimates.stratified_sample(spark, tables_dir)
    got = support.rows_of(sample)
    all_rows = {}
    for r in con.execute("SELECT * FROM street_reports").fetchall():
        all_rows[r] = all_rows.get(r, 0) + 1
    seen = {}
    for r in got:
        seen[r] = seen.get(r, 0) + 1
    assert all(seen[r] <= all_rows.get(r, 0) for r in seen)
    per = {}
    for r in got:
        m = re.match(r"^[0-9]{4}-[0-9]{2}-(.*)-street\.csv$", r[-1].rsplit("/", 1)[-1])
        d = m.group(1) if m else ""
        per[d] = per.get(d, 0) + 1
    for d, n in sizes.items():
        assert abs(per.get(d, 0) - n / 100) <= 3 * math.sqrt(n / 100) + 1


def test_stratified_keeps_a_huge_stratum_close_to_target(spark):
    rows = [("big", i) for i in range(200_000)] + [("small", i) for i in range(300)]
    df = spark.createDataFrame(rows, "s string, i long")
    got = dict(support.rows_of(estimates.stratified(df, "s", 0.01).groupBy("s").count()))
    assert abs(got["big"] - 2000) <= 5
    assert abs(got.get("small", 0) - 3) <= 3 * math.sqrt(3) + 1


def test_first_outcome_lags_and_district_quantiles(spark, data_root):
    from incident_analytics.sources import tables

    for size in ("sf0.01", "odd"):
        tables_dir = f"{data_root}/{size}"
        con = support.duck(tables_dir)
        lags = support.rows_of(outcomes.first_outcome_lags(
            tables.read_street_table(spark, tables_dir), tables.read_outcome_table(spark, tables_dir)))
        expected = con.execute(outcomes.FIRST_OUTCOME_LAGS_SQL).fetchall()
        assert support.mismatch(lags, expected) is None
        by_district = {}
        for _, d, lag in expected:
            by_district.setdefault(d, []).append(lag)
        got = {r[0]: r[1:] for r in support.rows_of(outcomes.outcome_lag_by_district(spark, tables_dir))}
        assert got.keys() == by_district.keys()
        for d, values in by_district.items():
            crimes, median, p90 = got[d]
            assert crimes == len(values)
            assert _acceptable(values, 0.5, median) and _acceptable(values, 0.9, p90)
