"""Feed-quality jobs on small tables built here (all rows made up for the test)."""

from builders import outcome_row, outcomes as outcome_rows, street, street_row, write_tables
from incident_analytics.plans import outcomes, quality


def test_versions_compare_null_equal_to_null_and_ignore_the_file(spark, scratch):
    rows = [
        street_row("p", outcome=None, source="a/2018-09-x-street.csv"),
        street_row("p", outcome=None, source="b/2018-09-x-street.csv"),   # same version, other file
        street_row("p", outcome="Charged"),                               # second version
        street_row("q", outcome=None), street_row("q", outcome=None),     # one version, repeated
        street_row(None), street_row(None, outcome="x"),                  # no id: never reported
    ]
    folder = write_tables(spark, f"{scratch}/t", rows, [])
    got = {r.crime_id: (r.rows, r.versions) for r in quality.conflicting_crime_ids(spark, folder).collect()}
    assert got == {"p": (3, 2)}
    dupes = quality.duplicate_street_lines(spark, folder).collect()
    assert [(r.crime_id, r.occurrences) for r in dupes] == [("q", 2)]
    assert quality.dedup_street_reports(spark, folder).count() == 6


def test_type_spellings_pool_case_and_white_space(spark, scratch):
    rows = [street_row("a", ctype="Shop theft"), street_row("b", ctype=" shop\ttheft "),
            street_row("c", ctype="SHOP   THEFT"), street_row("d", ctype="Shop theft"), street_row("e", ctype=None)]
    folder = write_tables(spark, f"{scratch}/t", rows, [])
    got = [tuple(r) for r in quality.crime_type_variants(spark, folder).collect()]
    assert got == [("shop theft", 3, 4)]


def test_late_rows_need_a_month_prefixed_file(spark, scratch):
    rows = [street_row("a", month="2018-08", source="x/2018-09-k-street.csv"),
            street_row("b", month="2018-09", source="x/2018-09-k-street.csv"),
            street_row("c", month="2018-01", source="x/unknown-street.csv")]
    folder = write_tables(spark, f"{scratch}/t", rows, [])
    got = [tuple(r) for r in quality.late_street_rows(spark, folder).collect()]
    assert got == [("x/2018-09-k-street.csv", "2018-08", 1)]


def test_coordinate_status_and_orphans(spark, scratch):
    rows = [street_row("a", lat="0.000000", lon="-0.000000"), street_row("b", lat=None),
            street_row("c"), street_row(" c")]
    outs = [outcome_row("c", "X"), outcome_row("zz", "Y"), outcome_row("zz", "Y"), outcome_row(None, "Z")]
    folder = write_tables(spark, f"{scratch}/t", rows, outs)
    status = {r.status: r.rows for r in quality.coordinate_quality(spark, folder).collect()}
    assert status == {"zero": 1, "missing": 1, "ok": 2}
    orphans = [r.crime_id for r in outcomes.orphan_outcomes(spark, folder).collect()]
    assert orphans == ["zz", "zz"]
    without = sorted(r.crime_id for r in outcomes.crimes_without_outcome(spark, folder).collect())
    assert without == [" c", "a", "b"]


def test_outcome_history_orders_and_deduplicates(spark, scratch):
    outs = [outcome_row("c", "B", "2018-11"), outcome_row("c", "A", "2018-10"),
            outcome_row("c", "A", "2018-10", source="dump/2018-10-x-outcomes.csv"),   # republished copy
            outcome_row("c", "C", "2018-11"), outcome_row("c", None, "2019-01"),
            outcome_row("d", "A", "2018-12"), outcome_row(None, "A", "2018-12")]
    folder = write_tables(spark, f"{scratch}/t", [street_row("c")], outs)
    hist = {r.crime_id: (list(r.outcomes), r.first_month, r.last_month)
            for r in outcomes.outcome_history(spark, folder).collect()}
    assert hist == {"c": (["A", "B", "C"], "2018-10", "2018-11"), "d": (["A"], "2018-12", "2018-12")}
    steps = {(r.from_type, r.to_type): r.transitions for r in outcomes.outcome_transitions(spark, folder).collect()}
    assert steps == {("A", "B"): 1, ("B", "C"): 1}
    mult = {r.outcomes: r.crimes for r in outcomes.outcome_multiplicity(spark, folder).collect()}
    assert mult == {4: 1}


def test_quarantine_of_empty_feeds(spark, scratch):
    files = spark.createDataFrame([("a/2018-09-x-street.csv", "Month")], "file_path string, header_line string")
    assert quality.quarantine(spark, street(spark, []), outcome_rows(spark, []), files, f"{scratch}/out").count() == 0
    rows = [street_row("a", source="a/2018-09-x-street.csv"), street_row("b")]
    (failed,) = quality.quarantine(spark, street(spark, rows), outcome_rows(spark, []), files, f"{scratch}/out").collect()
    assert failed.rows == 1 and spark.read.parquet(f"{scratch}/out/street").count() == 2
