"""Merging a batch into the versioned published table (made-up rows)."""

import os

from builders import outcome_row, street_row, write_tables
from incident_analytics.plans import upsert
from incident_analytics.sources import tables
from incident_analytics.sources.feeds import RECORD_SCHEMA


def published(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_batch_replaces_mentioned_crimes_and_keeps_the_rest(spark, scratch):
    old = published(spark, [("c1", "a", 1.0, 2.0, "T", "Open"), ("c9", "a", None, None, "T", "Old"),
                            ("None", "a", None, None, "T", "None")])
    folder = write_tables(spark, f"{scratch}/batch", [street_row("c1"), street_row(None)],
                          [outcome_row("c1", "Suspect charged")], records=old)
    root = f"{scratch}/published"
    first = sorted((r.crimeId, r.lastOutcome) for r in upsert.monthly_upsert(spark, folder, root).collect())
    assert first == [("None", "None"), ("None", "None"), ("c1", "Suspect charged"), ("c9", "Old")]
    again = sorted((r.crimeId, r.lastOutcome) for r in upsert.monthly_upsert(spark, folder, root).collect())
    assert again == first
    assert len([s for s in tables.list_snapshots(spark, root) if s[2]]) == 1


def test_a_batch_merged_before_adds_no_rows_without_an_id_again(spark, scratch):
    old = published(spark, [("c1", "a", 1.0, 2.0, "T", "Open"), ("None", "a", None, None, "T", "None")])
    batches = {
        "A": ([street_row("c1", outcome="From A"), street_row(None, ctype="A")], []),
        "B": ([street_row("c1", outcome="From B"), street_row(None, ctype="B")], []),
    }
    root = f"{scratch}/published"
    for step, name in enumerate("ABABB"):  # each time from files of its own
        folder = write_tables(spark, f"{scratch}/{step}", *batches[name], records=old)
        got = sorted((r.crimeId, r.crimeType, r.lastOutcome) for r in upsert.monthly_upsert(spark, folder, root).collect())
        nameless = [("None", c, "None") for c in ("AT" if step == 0 else "ABT")]
        assert got == [*nameless, ("c1", "Burglary", f"From {name}")]


def test_stopped_run_leaves_previous_table_current(spark, scratch):
    root = f"{scratch}/versioned"
    df = published(spark, [("c1", "a", 1.0, 2.0, "T", "Open")])
    tables.write_snapshot(df, root, "first")
    # A later write that stopped before committing: files but no success marker.
    os.makedirs(f"{root}/snapshot-00000002-second")
    open(f"{root}/snapshot-00000002-second/part-00000.parquet", "w").close()
    path, tag = tables.current_snapshot(spark, root)
    assert tag == "first" and spark.read.parquet(path).count() == 1
    new = tables.write_snapshot(df.union(df), root, "third")
    assert new.endswith("snapshot-00000003-third")
    assert tables.current_snapshot(spark, root)[1] == "third"
