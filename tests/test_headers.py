"""Header checks on a file listing built here (paths and headers made up for the test)."""

import datetime

from incident_analytics.operators import headers
from incident_analytics.sources.feeds import OUTCOME_HEADER, STREET_HEADER

STREET = ",".join(STREET_HEADER)
OUTCOME = ",".join(OUTCOME_HEADER)
BOM = "\ufeff"


def listing(spark, rows):
    when = datetime.datetime(2019, 3, 1)
    return spark.createDataFrame([(p, h, when) for p, h in rows], "file_path string, header_line string, modified_at timestamp")


CASES = [
    # path, header, conforms, missing, same_layout
    ("a/2018-01-x-street.csv", STREET, True, [], True),
    ("a/2018-01-x-street.csv.", STREET, True, [], True),  # not a street name: checked as outcomes
    ("a/2018-02-x-street.csv", STREET + "\r", True, [], True),
    ("a/2018-03-x-street.csv", BOM + STREET, False, ["Crime ID"], True),
    ("a/2018-04-x-street.csv", STREET.replace(",", ", "), False,
     ["Latitude", "Longitude", "Crime type", "Last outcome category"], True),
    ("a/2018-05-x-street.csv", STREET.replace("Crime ID", "Crime Id"), False, ["Crime ID"], False),
    ("a/2018-06-x-street.csv", STREET.replace("Longitude,Latitude", "Latitude,Longitude"), True, [], False),
    ("a/2018-07-x-street.csv", STREET + ",Extra", True, [], False),
    ("a/2018-08-x-street.csv", STREET.replace(",Context", ""), True, [], False),
    ("a/2018-09-x-outcomes.csv", OUTCOME, True, [], True),
    ("a/2018-10-x-outcomes.csv", OUTCOME.replace(",Outcome type", ""), False, ["Outcome type"], False),
    ("a/2018-11-x-outcomes.csv", STREET, False, ["Outcome type"], False),
]


def test_header_check_by_exact_name(spark):
    got = {r.file_path: (r.kind, r.conforms, list(r.missing)) for r in headers.header_check(listing(spark, [(c[0], c[1]) for c in CASES])).collect()}
    for path, _, conforms, missing, _ in CASES:
        kind = "street" if path.endswith("-street.csv") else "outcomes"
        if path.endswith("."):
            conforms, missing = False, ["Outcome type"]
        assert got[path] == (kind, conforms, missing), path


def test_layout_check_ignores_bom_cr_and_spaces(spark):
    got = {r.file_path: r.same_layout for r in headers.layout_check(listing(spark, [(c[0], c[1]) for c in CASES])).collect()}
    for path, _, _, _, same in CASES:
        if path.endswith("."):
            same = False
        assert got[path] is same, path
