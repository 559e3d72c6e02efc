"""Streaming jobs fed file by file (all rows made up for the tests)."""

import os

from builders import outcome_row, outcomes, street, street_row
from incident_analytics.plans.export import build_export
from incident_analytics.sources import tables
from incident_analytics.streaming import export as stream_export
from incident_analytics.streaming import jobs


_arrivals = iter(range(1_600_000_000, 1_700_000_000, 100))


def drop(df, folder, name):
    """Make ``df`` arrive in ``folder`` as one file, later than every file dropped before."""
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_stage_{name}")
    part = next(f for f in os.listdir(f"{folder}/_stage_{name}") if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.rename(f"{folder}/_stage_{name}/{part}", f"{folder}/{name}.parquet")
    t = next(_arrivals)
    os.utime(f"{folder}/{name}.parquet", (t, t))


STREET = [street_row("c1", outcome="Open"), street_row("c2", outcome="Open"), street_row(None),
          street_row("c3", source="x/2018-10-kelmoor-street.csv")]
OUTCOMES = [outcome_row("c1", "Suspect charged", "2018-10"), outcome_row("c1", "Offender fined", "2018-11"),
            outcome_row("c3", "Unable to prosecute", "2019-01"), outcome_row("zz", "Orphan")]


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_export_stream_matches_batch_export_whatever_the_order(spark, scratch):
    expected = sorted_rows(build_export(street(spark, STREET), outcomes(spark, OUTCOMES)))
    s_dir, o_dir, out = f"{scratch}/street", f"{scratch}/outcomes", f"{scratch}/out"
    # Outcomes first, including one long before its crime arrives.
    drop(outcomes(spark, OUTCOMES[:2]), o_dir, "o1")
    os.makedirs(s_dir)
    q = stream_export.start_export_stream(spark, s_dir, o_dir, out, buckets=4)
    q.awaitTermination()
    assert sorted_rows(stream_export.read_published(spark, out)) == []
    drop(street(spark, STREET[:2]), s_dir, "s1")
    stream_export.start_export_stream(spark, s_dir, o_dir, out, buckets=4).awaitTermination()
    drop(street(spark, STREET[2:]), s_dir, "s2")
    drop(outcomes(spark, OUTCOMES[2:]), o_dir, "o2")
    stream_export.start_export_stream(spark, s_dir, o_dir, out, buckets=4).awaitTermination()
    assert sorted_rows(stream_export.read_published(spark, out)) == expected
    # A restart with nothing new changes nothing.
    stream_export.start_export_stream(spark, s_dir, o_dir, out, buckets=4).awaitTermination()
    assert sorted_rows(stream_export.read_published(spark, out)) == expected


def test_counts_and_dedup_survive_restarts(spark, scratch):
    s_dir, out_c, out_d = f"{scratch}/street", f"{scratch}/counts", f"{scratch}/dedup"
    drop(street(spark, STREET[:2] + [STREET[0]]), s_dir, "s1")
    jobs.start_district_month_counts(spark, s_dir, out_c).awaitTermination()
    jobs.start_dedup_crimes(spark, s_dir, out_d).awaitTermination()
    drop(street(spark, STREET[2:] + [STREET[1]]), s_dir, "s2")
    jobs.start_district_month_counts(spark, s_dir, out_c).awaitTermination()
    jobs.start_dedup_crimes(spark, s_dir, out_d).awaitTermination()
    counts = {(r.month, r.districtName): r.crimes for r in jobs.read_current(spark, f"{out_c}/table", jobs.COUNTS_SCHEMA).collect()}
    assert counts == {("2018-09", "east-orwin"): 5, ("2018-09", "kelmoor"): 1}
    kept = jobs.read_current(spark, f"{out_d}/table", jobs.STREET_SCHEMA).collect()
    assert sorted(r.crime_id for r in kept) == ["c1", "c2", "c3"]
    assert all(tuple(r) in set(STREET) for r in kept)


def test_latest_outcome_does_not_depend_on_arrival_order(spark, scratch):
    o_dir, out = f"{scratch}/outcomes", f"{scratch}/latest"
    drop(outcomes(spark, [outcome_row("c1", "B", "2019-02")]), o_dir, "o1")
    jobs.start_latest_outcome(spark, o_dir, out).awaitTermination()
    drop(outcomes(spark, [outcome_row("c1", "A", "2018-12"), outcome_row("c1", None, "2019-09"),
                          outcome_row("c2", "C", "2018-01")]), o_dir, "o2")
    jobs.start_latest_outcome(spark, o_dir, out).awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_current(spark, f"{out}/table", jobs.LATEST_SCHEMA).collect())
    assert got == [("c1", "2019-02", "B"), ("c2", "2018-01", "C")]


def test_outcomes_behind_the_lateness_bound_are_dropped(spark, scratch):
    o_dir, out = f"{scratch}/outcomes", f"{scratch}/late"
    # One file per micro-batch. A row is late once the watermark reached before its
    # batch (latest month seen, less the bound) has passed its month.
    drop(outcomes(spark, [outcome_row("c1", "A", "2019-01")]), o_dir, "o1")
    drop(outcomes(spark, [outcome_row("c2", "A", "2019-06")]), o_dir, "o2")
    drop(outcomes(spark, [outcome_row("c5", "A", "2019-06")]), o_dir, "o3")
    drop(outcomes(spark, [outcome_row("c3", "A", "2019-01"), outcome_row("c4", "A", "2019-05")]), o_dir, "o4")
    q = jobs.start_late_outcomes(spark, o_dir, out, lateness="62 days", max_files_per_trigger=1)
    q.awaitTermination()
    got = {(r.month, r.outcome_type): r.outcomes for r in jobs.read_current(spark, f"{out}/table", jobs.LATE_SCHEMA).collect()}
    assert got == {("2019-01", "A"): 1, ("2019-06", "A"): 2, ("2019-05", "A"): 1}


def test_a_malformed_month_does_not_stop_the_outcome_stream(spark, scratch):
    o_dir, out = f"{scratch}/outcomes", f"{scratch}/late"
    # Deliberately corrupted months, made up for the test.
    rows = [outcome_row("c1", "A", "2019-01"), outcome_row("c2", "A", "2019-13"), outcome_row("c3", "A", "n/a"), outcome_row("c4", "A", None)]
    drop(outcomes(spark, rows), o_dir, "o1")
    jobs.start_late_outcomes(spark, o_dir, out).awaitTermination()
    got = jobs.read_current(spark, f"{out}/table", jobs.LATE_SCHEMA).collect()
    assert [(r.month, r.outcomes) for r in got] == [("2019-01", 1)]


def test_export_stream_recovers_from_a_failed_batch(spark, scratch, monkeypatch):
    expected = sorted_rows(build_export(street(spark, STREET), outcomes(spark, OUTCOMES)))
    s_dir, o_dir, out = f"{scratch}/street", f"{scratch}/outcomes", f"{scratch}/out"
    drop(street(spark, STREET), s_dir, "s1")
    drop(outcomes(spark, OUTCOMES), o_dir, "o1")
    real = stream_export.export_buckets

    def failing(landed):
        raise RuntimeError("stopped after landing, before publishing")

    monkeypatch.setattr(stream_export, "export_buckets", failing)
    q = stream_export.start_export_stream(spark, s_dir, o_dir, out, buckets=4)
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert q.exception() is not None
    monkeypatch.setattr(stream_export, "export_buckets", real)
    stream_export.start_export_stream(spark, s_dir, o_dir, out, buckets=4).awaitTermination()
    assert sorted_rows(stream_export.read_published(spark, out)) == expected


def test_keyed_outputs_keep_two_snapshots_of_their_own(spark, scratch):
    from incident_analytics.sources import tables
    from incident_analytics.streaming.feeds import merge_keyed

    root = f"{scratch}/latest"
    # A snapshot left by another run is never removed.
    tables.write_snapshot(outcomes(spark, []).select("crime_id", "month", "outcome_type"), root, "earlier")
    sink = merge_keyed(root, ["crime_id"])
    for i in range(4):
        sink(outcomes(spark, [outcome_row(f"c{i}", "A", "2019-01")]).select("crime_id", "month", "outcome_type"), i)
    committed = [(n, t) for n, t, ok in tables.list_snapshots(spark, root) if ok]
    assert committed == [(1, "earlier"), (4, "b2"), (5, "b3")]
    got = sorted(r.crime_id for r in jobs.read_current(spark, root, jobs.LATEST_SCHEMA).collect())
    assert got == ["c0", "c1", "c2", "c3"]


def test_a_table_replaced_in_place_is_counted_anew(spark, scratch):
    for n in (1, 3):
        outcomes(spark, [outcome_row("c1", "A", "2019-01")] * n).write.mode("overwrite").parquet(f"{scratch}/outcome_reports.parquet")
        assert [r.outcomes for r in jobs.stream_late_outcomes(spark, scratch).collect()] == [n]


def test_a_stream_goes_on_when_a_file_is_added(spark, scratch):
    folder = f"{scratch}/street_reports.parquet"
    drop(street(spark, [street_row("c1"), street_row("c2")]), folder, "one")
    count = lambda: sum(r.crimes for r in jobs.stream_district_month_counts(spark, scratch).collect())
    out = lambda: tables.resumable_dir(spark, "stream_district_month_counts", scratch, ["street_reports"])
    assert count() == 2
    first = out()
    drop(street(spark, [street_row("c3")]), folder, "two")
    assert count() == 3 and out() == first
    assert sorted(f for f in os.listdir(f"{first}/_checkpoint/commits") if f[0] != ".") == ["0", "1"]  # two batches, not all anew
    drop(street(spark, [street_row("c4")]), folder, "one")
    assert count() == 2 and out() != first
