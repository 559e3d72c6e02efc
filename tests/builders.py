"""Small raw feed tables built in the tests (all values are made up for the tests)."""

from incident_analytics.sources.feeds import OUTCOME_COLUMNS, OUTCOME_SCHEMA, STREET_COLUMNS, STREET_SCHEMA


def street_row(crime_id, month="2018-09", lat="51.500000", lon="-0.125000", ctype="Burglary",
               outcome=None, source="extract-1/2018-09-east-orwin-street.csv", **extra):
    row = dict.fromkeys(STREET_COLUMNS)
    row.update(crime_id=crime_id, month=month, reported_by="Force A", falls_within="Force A",
               latitude=lat, longitude=lon, crime_type=ctype, last_outcome_category=outcome,
               source_file=source, **extra)
    return tuple(row[c] for c in STREET_COLUMNS)


def outcome_row(crime_id, outcome_type, month="2018-10", source="extract-1/2018-10-east-orwin-outcomes.csv"):
    row = dict.fromkeys(OUTCOME_COLUMNS)
    row.update(crime_id=crime_id, month=month, reported_by="Force A", falls_within="Force A",
               outcome_type=outcome_type, source_file=source)
    return tuple(row[c] for c in OUTCOME_COLUMNS)


def street(spark, rows):
    return spark.createDataFrame(rows, STREET_SCHEMA)


def outcomes(spark, rows):
    return spark.createDataFrame(rows, OUTCOME_SCHEMA)


def write_tables(spark, folder, street_rows, outcome_rows, records=None):
    """A tables folder holding the two raw feeds (and optionally a published table)."""
    street(spark, street_rows).write.parquet(f"{folder}/street_reports.parquet")
    outcomes(spark, outcome_rows).write.parquet(f"{folder}/outcome_reports.parquet")
    if records is not None:
        records.write.parquet(f"{folder}/crime_records.parquet")
    return folder
