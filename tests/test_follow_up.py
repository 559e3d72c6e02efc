"""Follow-up curves, near repeats, registers and forecasts on small tables built here (all rows made up for the tests)."""

import datetime
import itertools
import math
import random

import pytest

from builders import outcome_row, street, street_row, write_tables
from incident_analytics.plans import follow_up, near_repeats, register, trends


def test_unresolved_curve_equals_a_plain_loop(spark):
    r = random.Random(4)
    crimes = [(r.choice("ab"), r.randint(0, 30), r.choice([None, r.randint(0, 45)])) for _ in range(300)] + [("late", 41, None), ("c", 40, 50)]
    end = 40
    df = spark.createDataFrame(crimes, "group string, start int, resolved int")
    got = {(x.group, x.lag): (x.at_risk, x.resolved, x.unresolved) for x in follow_up.unresolved_curve(df, spark.createDataFrame([(end,)], "end int")).collect()}
    want = {}
    for group in "abc":
        share = 1.0
        for lag in range(60):
            took = [(s, None if d is None else max(d - s, 0)) for g, s, d in crimes if g == group]
            risk = [t for s, t in took if s + lag <= end and (t is None or t >= lag)]
            if risk:
                done = sum(t == lag for t in risk)
                share *= 1 - done / len(risk)
                want[group, lag] = (len(risk), done, pytest.approx(share))
    assert got == want


def haversine(a, b):
    (p, q), (r, s) = ([math.radians(v) for v in x] for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * near_repeats.EARTH_RADIUS * math.asin(min(1, math.sqrt(h)))


def test_close_pairs_equal_a_plain_count_anywhere_on_earth(spark):
    r = random.Random(5)
    centres = [(51.5, -0.1), (0.0, 0.0), (-33.0, 179.9999), (-33.0, -179.9999), (89.9999, 10.0), (89.9999, -170.0), (-0.1, 51.5)]
    crimes = [(r.choice("xy"), round(lat + r.uniform(-0.01, 0.01), 4), lon + round(r.uniform(-0.01, 0.01), 4), r.randint(0, 5)) for lat, lon in centres for _ in range(60)]
    crimes += crimes[:40] + [(t, a, o, m + 1) for t, a, o, m in crimes[:40]]
    df = spark.createDataFrame(crimes, "type string, latitude double, longitude double, month int").groupBy("type", "latitude", "longitude", "month").count().withColumnRenamed("count", "n")
    want = {}
    for a, b in itertools.combinations(crimes, 2):
        if a[0] == b[0]:
            metres = haversine(a[1:3], b[1:3])
            band = 0 if a[1:3] == b[1:3] else next((x for x in near_repeats.BANDS if metres <= x), None)
            if band is not None:
                key = a[0], band, abs(a[3] - b[3])
                want[key] = want.get(key, 0) + 1
    assert {(x.type, x.band, x.lag): x.pairs for x in near_repeats.close_pairs(df).collect()} == want
    assert sum(x.at_lag for x in near_repeats.pairs_by_lag(df).collect()) == sum(math.comb(sum(c[0] == t for c in crimes), 2) for t in "xy")


FILES = [("old/2018-09-x-street.csv", 1), ("new/2018-09-x-street.csv", 2), ("new/2018-10-y-street.csv", 2), ("last/2018-09-x-street.csv", 3)]


def tables_with_files(spark, folder, street_rows, outcome_rows):
    write_tables(spark, folder, street_rows, outcome_rows)
    files = [(path, "", datetime.datetime(2019, 1, day)) for path, day in FILES]
    spark.createDataFrame(files, "file_path string, header_line string, modified_at timestamp").write.parquet(f"{folder}/feed_files.parquet")
    return folder


def test_register_merges_copies_and_keeps_shared_ids_apart(spark, scratch):
    rows = [
        street_row(" AB ", outcome="Old", source=FILES[0][0]), street_row("ab", ctype="burglary ", outcome="New", source=FILES[1][0]),
        street_row("ab", ctype="burglary ", outcome=None, source=FILES[1][0]), street_row("AB", outcome="Unlisted", source="z/2018-09-z-street.csv"),
        street_row("p", month="2018-09"), street_row("P", month="2018-10", ctype=None), street_row("  "), street_row(None, ctype="Burglary"),
    ]
    outcomes = [outcome_row("Ab", "B", "2018-11"), outcome_row("ab", "A", "2018-11"), outcome_row("ab", None, "2019-01"), outcome_row("p", "Never"), outcome_row("", "Never")]
    folder = tables_with_files(spark, f"{scratch}/t", rows, outcomes)
    for _ in range(2):
        got = sorted((r.crimeId, r.districtName, r.crimeType, r.lastOutcome, r.month) for r in register.crime_register(spark, folder, f"{scratch}/out").collect())
        assert got == [
            ("None", "east-orwin", "Burglary", "None", "2018-09")] * 3 + [("None", "east-orwin", "None", "None", "2018-10"), ("ab", "x", "Burglary", "B", "2018-09"),
        ]


def test_versions_end_when_the_next_one_begins(spark, scratch):
    states = [("A", 0), ("A", 1), ("B", 2), ("A", 3), ("A", 3)]
    rows = [street_row("c", outcome=o, source=FILES[i][0]) for o, i in states] + [street_row(None, source=FILES[0][0])] * 2 + [street_row("c", source="unlisted.csv")]
    folder = tables_with_files(spark, f"{scratch}/t", rows, [])
    got = [(r.crimeId, r.districtName, r.lastOutcome, r.valid_from.day, r.valid_to and r.valid_to.day) for r in register.crime_versions(spark, folder, f"{scratch}/out").collect()]
    # On the second day both files carry the crime; the greater district counts.
    assert sorted(got, key=str) == [("None", "x", "None", 1, None)] * 2 + [("c", "x", "A", 1, 2), ("c", "x", "A", 3, None), ("c", "y", "B", 2, 3)]


def test_forecast_sees_earlier_months_only_and_beats_plain_guesses(spark, scratch):
    r = random.Random(6)
    rate = {f"E{i}": r.choice([0.5, 2, 6]) for i in range(60)}
    counts = {(a, m): sum(r.random() < v / 20 for _ in range(20)) for a, v in rate.items() for m in range(1, 13)}
    rows = [street_row(None, month=f"2018-{m:02d}", lsoa_code=a) for (a, m), n in counts.items() for _ in range(n)]

    def forecasts(rows, name):
        street(spark, rows).write.parquet(f"{scratch}/{name}/street_reports.parquet")
        return {(f.lsoa_code, f.month): (f.forecast, f.actual) for f in trends.area_crime_forecast(spark, f"{scratch}/{name}").collect()}

    found = forecasts(rows, "a")
    assert {m for _, m in found} == {f"2018-{m:02d}" for m in range(7, 13)} | {"2019-01"}
    assert all(f >= 0 and (actual is None) == (m == "2019-01") for (_, m), (f, actual) in found.items())
    tested = [(a, int(m[5:]), f, n) for (a, m), (f, n) in found.items() if n is not None]
    assert all(counts[a, m] == n for a, m, _, n in tested)

    def error(guess):
        return sum((guess(a, m, f) - n) ** 2 for a, m, f, n in tested)

    mean = {m: sum(counts[a, k] for a in rate for k in range(1, m)) / (m - 1) / len(rate) for m in range(7, 13)}
    assert error(lambda a, m, f: f) < min(error(lambda a, m, f: counts[a, m - 1]), error(lambda a, m, f: mean[m]))
    changed = forecasts([x for x in rows if x[1] != "2018-11"] + [street_row(None, month="2018-12", lsoa_code="E0")] * 50, "b")
    assert all(changed[k][0] == pytest.approx(found[k][0]) for k in found if k[1] <= "2018-11")
