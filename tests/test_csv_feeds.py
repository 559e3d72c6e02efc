"""Reading the monthly CSV files of a download root (all rows made up for the tests)."""

import os

import pytest

from builders import street, street_row
from incident_analytics.plans.export import export_csv_feeds
from incident_analytics.sources.feed_files import tasks_for, write_feed_files
from incident_analytics.sources.feeds import OUTCOME_HEADER, STREET_HEADER, read_outcomes_csv, read_street_csv

STREET_HEAD = ",".join(STREET_HEADER)
OUTCOME_HEAD = ",".join(OUTCOME_HEADER)


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def street_line(cid, ctype="Burglary", outcome="Under investigation", lat="51.500000", lon="-0.125000"):
    return f'{cid},2018-09,Force A,Force A,{lon},{lat},On or near X,E01,Area 1,"{ctype}",{outcome},'


@pytest.fixture()
def root(scratch):
    base = f"{scratch}/downloads"
    write(f"{base}/2018-09/2018-09-east-orwin-street.csv", [
        STREET_HEAD,
        street_line("aa01"),
        street_line("", "Nuisance behaviour", ""),
        street_line("aa02", "Shop theft, with force", "Offender fined", lat="", lon=""),
        "",
    ])
    write(f"{base}/dump-2019-02-11/unknown-street.csv", [STREET_HEAD, street_line("aa03")])
    write(f"{base}/2018-10/2018-10-east-orwin-outcomes.csv", [
        OUTCOME_HEAD,
        "aa01,2018-10,Force A,Force A,-0.125000,51.500000,On or near X,E01,Area 1,Suspect charged",
        "aa01,2018-11,Force A,Force A,-0.125000,51.500000,On or near X,E01,Area 1,Offender fined",
        "zz99,2018-11,Force A,Force A,-0.125000,51.500000,On or near X,E01,Area 1,Orphan",
    ])
    return base


def test_street_rows_blank_line_skipped_and_empty_fields_null(spark, root):
    rows = {r.crime_id: r for r in read_street_csv(spark, root).collect()}
    assert set(rows) == {"aa01", None, "aa02", "aa03"}
    assert rows[None].last_outcome_category is None
    assert rows["aa02"].crime_type == "Shop theft, with force" and rows["aa02"].latitude is None
    assert rows["aa01"].source_file == "2018-09/2018-09-east-orwin-street.csv"


def test_export_from_csv_root(spark, root, scratch):
    out = export_csv_feeds(spark, root, out=f"{scratch}/published")
    got = sorted((r.crimeId, r.districtName, r.lastOutcome) for r in out.collect())
    assert got == [
        ("None", "east-orwin", "None"),
        ("aa01", "east-orwin", "Offender fined"),
        ("aa01", "east-orwin", "Suspect charged"),
        ("aa02", "east-orwin", "Offender fined"),
        ("aa03", "", "Under investigation"),
    ]


def test_missing_required_header_names_the_column(spark, scratch):
    base = f"{scratch}/bad"
    write(f"{base}/2018-09/2018-09-x-outcomes.csv", ["Crime ID,Month,Outcome kind", "a,2018-09,b"])
    with pytest.raises(Exception, match="Outcome type"):
        read_outcomes_csv(spark, base).collect()


def test_every_file_is_bound_by_its_own_header(spark, scratch):
    base = f"{scratch}/mixed"
    write(f"{base}/2018-09/2018-09-a-street.csv", [STREET_HEAD, street_line("a1")])
    swapped = STREET_HEAD.replace("Longitude,Latitude", "Latitude,Longitude")
    write(f"{base}/2018-10/2018-10-a-street.csv", [swapped, street_line("a2", lat="-0.125000", lon="51.500000")])
    write(f"{base}/2018-10/2018-10 b%20é-street.csv", ["\ufeffExtra, Crime ID, Crime type, Longitude, Latitude, Last outcome category\r", 'x, a3 ,"a ""b"",', 'c",1.5,2.5, y', "", "short"])
    write(f"{base}/2018-11/2018-11-a-street.csv", [STREET_HEAD + "\r", street_line("a4") + "\r", "\r"])
    rows = {r.crime_id: r for r in read_street_csv(spark, base).collect()}
    assert set(rows) == {"a1", "a2", " a3 ", None, "a4"}
    assert all((rows[i].latitude, rows[i].longitude) == ("51.500000", "-0.125000") for i in ("a1", "a2", "a4"))
    odd = rows[" a3 "]
    assert (odd.crime_type, odd.longitude, odd.latitude, odd.last_outcome_category, odd.month) == ('a "b",\nc', "1.5", "2.5", " y", None)
    assert odd.source_file == "2018-10/2018-10 b%20é-street.csv" and rows["a4"].context is None


def test_more_columns_than_can_be_read_is_an_error(spark, scratch):
    write(f"{scratch}/wide/2018-09/2018-09-a-street.csv", [STREET_HEAD + "".join(f",x{i}" for i in range(40))])
    with pytest.raises(Exception, match="more than 40 columns"):
        read_street_csv(spark, f"{scratch}/wide").collect()


def test_files_without_a_required_column_are_set_aside_and_reported(spark, root, scratch):
    write(f"{root}/2018-10/2018-10-b-street.csv", [STREET_HEAD.replace("Crime ID", "Crime Id"), street_line("b1"), street_line("b2")])
    write(f"{root}/2018-11/2018-11-b-street.csv", ["Month,Latitude"])
    write(f"{root}/2018-10/2018-10-b-outcomes.csv", ["Crime ID,Month", "aa02,2018-10"])
    with pytest.raises(Exception, match="lacks the required column"):
        export_csv_feeds(spark, root, out=f"{scratch}/strict")
    for _ in range(2):  # a second run replaces the first
        out = export_csv_feeds(spark, root, out=f"{scratch}/published", set_aside=f"{scratch}/aside")
        assert out.count() == 5
        files = {r.source_file: (r.kind, r.missing, r.rows) for r in spark.read.parquet(f"{scratch}/aside/files").collect()}
        assert files == {
            "2018-10/2018-10-b-street.csv": ("street", ["Crime ID"], 2),
            "2018-11/2018-11-b-street.csv": ("street", ["Crime ID", "Longitude", "Crime type", "Last outcome category"], 0),
            "2018-10/2018-10-b-outcomes.csv": ("outcomes", ["Outcome type"], 1),
        }
        # Accepted and set-aside rows add up to the input.
        aside = spark.read.parquet(f"{scratch}/aside/street")
        assert aside.count() + 4 == 6 and {r.crime_type for r in aside.collect()} == {"Burglary"}


def test_written_feed_files_read_back_as_the_same_rows(spark, scratch):
    sources = ["d-1/2018-09-x-street.csv", "d-2/2018-09-x-street.csv", "d-2/unknown-street.csv"]
    made = [street_row(f"c{i}", source=sources[i % 2], outcome=o) for i, o in enumerate(['say "no", now', "two\nlines", " padded ", None, "\\", "é,"] * 5)]
    rows = street(spark, made)
    swapped = ",".join(reversed(STREET_HEADER)) + "\r"
    files = spark.createDataFrame([(sources[0], STREET_HEAD), (sources[1], swapped), (sources[2], STREET_HEAD)], "file_path string, header_line string")
    back = read_street_csv(spark, write_feed_files(rows, files, f"{scratch}/written"))
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))
    assert os.path.getsize(f"{scratch}/written/{sources[2]}") == len(STREET_HEAD) + 1
    assert os.listdir(scratch) == ["written"]
    with pytest.raises(FileExistsError):
        write_feed_files(rows, files, f"{scratch}/written")


def test_no_files_raises(spark, scratch):
    os.makedirs(f"{scratch}/empty/2018-09")
    with pytest.raises(Exception):
        read_outcomes_csv(spark, f"{scratch}/empty")


def test_command_line_export_kpi_and_query(spark, root, scratch, capsys):
    from incident_analytics.__main__ import main

    out = f"{scratch}/cli-published"
    assert main(["export", "--input", root, "--out", out], spark=spark) == 0
    assert main(["kpi", "--input", out, "--kind", "count", "--by", "districtName", "--limit", "10"], spark=spark) == 0
    assert main(["query", "--input", out, "SELECT count(*) AS n FROM data;"], spark=spark) == 0
    printed = capsys.readouterr().out
    assert "published 5 rows" in printed and "east-orwin" in printed and printed.endswith("\nn\n5\n")


def test_more_rows_are_written_by_more_tasks():
    assert [tasks_for(n, 12) for n in (0, 1_000_000, 12_000_000, 10**9)] == [12, 12, 48, 200]


def test_written_values_follow_repeated_unknown_and_oddly_written_names(spark, tmp_path):
    rows = spark.createDataFrame([("a,b", "x", "f/1-street.csv")], "crime_id string, month string, source_file string")
    files = spark.createDataFrame([("f/1-street.csv", "MONTH,Other,crime id ,Month")], "file_path string, header_line string")
    root = write_feed_files(rows, files, f"{tmp_path}/root")
    with open(f"{root}/f/1-street.csv") as f:
        assert f.read() == 'MONTH,Other,crime id ,Month\nx,,"a,b",x\n'
