"""Data-quality checks on the raw feeds and the file listing.

The feeds are dirty in known ways: repeated lines, crimes re-published in a later
download folder, a placeholder id shared by unrelated rows, late rows, missing or
placeholder coordinates, crime types that differ only in case or spacing, and files
whose header lacks a column. Each job here measures one of those, so that the
export's silent behaviour (it multiplies, drops or keeps such rows) can be seen.

All jobs are aggregations with map-side combining: a hot key (one district, one
repeated line, one shared id) is reduced inside each task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.functions.columns import (
    canonical_text,
    district_from_path,
    file_month,
    folder,
    lenient_double,
    month_span,
)
from incident_analytics.operators import headers
from incident_analytics.operators.joins import broadcast_if_small
from incident_analytics.sources import tables
from incident_analytics.sources.feeds import OUTCOME_COLUMNS, STREET_COLUMNS


def _street(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_street_table(spark, tables_dir)


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_outcome_table(spark, tables_dir)


def _count(name: str = "rows"):
    return F.count(F.lit(1)).alias(name)


# --------------------------------------------------------------------------- missing values

def null_profile_of(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, column_name, rows, nulls`` for every column of ``df``, in one scan."""
    aggs = [_count("rows")] + [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    one_row = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(df.columns)])
    return one_row.select(F.lit(table_name).alias("table_name"), "rows", F.inline(pairs)).select(
        "table_name", "column_name", "rows", "nulls"
    )


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values in every column of both raw feeds (empty strings are not missing)."""
    return null_profile_of(_street(spark, tables_dir), tables.STREET_TABLE).unionByName(
        null_profile_of(_outcomes(spark, tables_dir), tables.OUTCOME_TABLE)
    )


# --------------------------------------------------------------------------- single-table checks

def force_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street rows reported by another force than the one whose area they fall in."""
    s = _street(spark, tables_dir)
    return (
        s.where(F.col("reported_by").isNotNull() & F.col("falls_within").isNotNull()
                & (F.col("reported_by") != F.col("falls_within")))
        .groupBy("reported_by", "falls_within")
        .agg(_count())
    )


def coordinate_status(lat: str = "latitude", lon: str = "longitude"):
    """'missing' when a coordinate is NULL, 'zero' when both read as 0, else 'ok'."""
    la, lo = lenient_double(lat), lenient_double(lon)
    return (
        F.when(F.col(lat).isNull() | F.col(lon).isNull(), F.lit("missing"))
        .when((la == 0) & (lo == 0), F.lit("zero"))
        .otherwise(F.lit("ok"))
    )


def coordinate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district, street rows with missing, placeholder-zero or usable coordinates."""
    s = _street(spark, tables_dir)
    return s.groupBy(
        district_from_path("source_file").alias("districtName"), coordinate_status().alias("status")
    ).agg(_count())


def crime_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crime type spellings grouped when they differ only in case or white space."""
    s = _street(spark, tables_dir).where(F.col("crime_type").isNotNull())
    per_spelling = s.groupBy(canonical_text("crime_type").alias("canonical_type"), "crime_type").agg(_count())
    return per_spelling.groupBy("canonical_type").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("rows").cast("long").alias("rows")
    )


def duplicate_street_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street lines that occur more than once (all 13 columns equal, NULL equal to NULL)."""
    s = _street(spark, tables_dir)
    return s.groupBy(*STREET_COLUMNS).agg(_count("occurrences")).where(F.col("occurrences") > 1)


def dedup_street_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct street line once, all columns unchanged."""
    return _street(spark, tables_dir).select(*STREET_COLUMNS).distinct()


def conflicting_crime_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crime ids carried by street rows that disagree in content (source file aside)."""
    s = _street(spark, tables_dir).where(F.col("crime_id").isNotNull())
    content = [c for c in STREET_COLUMNS if c != "source_file"]
    versions = s.groupBy(*content).agg(_count())
    return (
        versions.groupBy("crime_id")
        .agg(F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def cross_district_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crime ids found under more than one district (by file name)."""
    s = _street(spark, tables_dir).where(F.col("crime_id").isNotNull())
    pairs = s.select("crime_id", district_from_path("source_file").alias("d")).distinct()
    return pairs.groupBy("crime_id").agg(F.count(F.lit(1)).alias("districts")).where(F.col("districts") >= 2)


def republished_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crimes published in two or more download folders, and whether their last outcome changed."""
    s = _street(spark, tables_dir).where(F.col("crime_id").isNotNull())
    per_id = s.groupBy("crime_id").agg(
        F.count_distinct(folder("source_file")).alias("folders"),
        F.count_distinct("last_outcome_category").alias("outcomes"),
    )
    return per_id.where(F.col("folders") >= 2).withColumn("changed", F.col("outcomes") > 1)


def late_street_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street rows filed under a later month than their own (file month differs from row month)."""
    s = _street(spark, tables_dir)
    fm = file_month("source_file")
    return (
        s.where((fm != "") & (fm != F.col("month")))
        .groupBy("source_file", "month")
        .agg(_count())
    )


# --------------------------------------------------------------------------- the file listing

def feed_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each downloaded file's header checked for the export's required columns, by exact name."""
    return headers.header_check(tables.read_feed_files(spark, tables_dir))


def feed_column_order_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose columns are not the standard layout, in order."""
    return headers.layout_check(tables.read_feed_files(spark, tables_dir))


def rows_per_source(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``source_file, kind, rows`` over both feeds."""
    return (
        street.groupBy("source_file").agg(_count()).withColumn("kind", F.lit("street"))
        .unionByName(outcomes.groupBy("source_file").agg(_count()).withColumn("kind", F.lit("outcomes")))
    )


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed file with the rows it contributed to its feed, 0 for empty files."""
    files = tables.read_feed_files(spark, tables_dir).select(
        "file_path", F.when(F.col("file_path").endswith("-street.csv"), "street")
        .when(F.col("file_path").endswith("-outcomes.csv"), "outcomes").alias("kind")
    )
    counts = rows_per_source(_street(spark, tables_dir), _outcomes(spark, tables_dir))
    joined = files.join(
        counts, (files["file_path"] == counts["source_file"]) & (files["kind"] == counts["kind"]), "left"
    )
    return joined.select(files["file_path"], F.coalesce(counts["rows"], F.lit(0)).alias("rows"))


def feed_coverage_gaps(spark: SparkSession, tables_dir: str, start: str = "2017-01", end: str = "2018-12") -> DataFrame:
    """District and month pairs in the crime span with no street row.

    Districts come from the listing's street file names; every district is paired
    with every month of the span by exploding the span, not by a join.
    """
    files = tables.read_feed_files(spark, tables_dir)
    districts = (
        files.select(district_from_path("file_path").alias("districtName"))
        .where(F.col("districtName") != "")
        .distinct()
    )
    months = F.array(*[F.lit(m) for m in month_span(start, end)])
    pairs = districts.select(F.explode(months).alias("month"), "districtName")
    covered = (
        _street(spark, tables_dir)
        .select("month", district_from_path("source_file").alias("districtName"))
        .distinct()
    )
    return pairs.join(covered, ["month", "districtName"], "left_anti")


def quarantine(
    spark: SparkSession, street: DataFrame, outcomes: DataFrame, files: DataFrame, out: str
) -> DataFrame:
    """Split both feeds by whether their file's header passes the required-column check.

    Writes ``<out>/street`` and ``<out>/outcomes``, each partitioned into
    ``status=accepted`` and ``status=quarantined``: every input row lands in exactly
    one of them, in a single write per feed. Returns one row per failing file with
    rows: ``file_path, missing, rows``.
    """
    checked = headers.header_check(files)
    failing = checked.where(~F.col("conforms")).select(F.col("file_path").alias("_failed"), "missing")
    reports = []
    for name, feed, cols in (("street", street, STREET_COLUMNS), ("outcomes", outcomes, OUTCOME_COLUMNS)):
        tagged = feed.join(failing, feed["source_file"] == failing["_failed"], "left").select(
            *cols, F.when(F.col("_failed").isNull(), "accepted").otherwise("quarantined").alias("status")
        )
        path = f"{out.rstrip('/')}/{name}"
        tables.write_table(tagged, path, partition_by=("status",))
        reports.append(
            spark.read.schema(tagged.schema).parquet(path).where(F.col("status") == "quarantined").groupBy("source_file").agg(_count())
        )
    per_file = reports[0].unionByName(reports[1])
    return per_file.join(failing, per_file["source_file"] == failing["_failed"]).select(
        F.col("source_file").alias("file_path"), "missing", "rows"
    )


def quarantine_bad_headers(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Set aside the rows of files whose header fails the check, and report what was set aside."""
    out = out or tables.job_dir(spark, "quarantine", tables_dir)
    tables.check_output_location(out, [tables_dir])
    return quarantine(
        spark, _street(spark, tables_dir), _outcomes(spark, tables_dir), tables.read_feed_files(spark, tables_dir), out
    )


def district_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street rows whose file names no district or another one than is usual for their police force, with the usual one.

    A force's usual district is the one that most of its rows name (ties to the smallest); rows without a district don't vote.
    """
    rows = _street(spark, tables_dir).select("crime_id", "month", "falls_within", "source_file", district_from_path("source_file").alias("districtName"))
    votes = rows.where("districtName != ''").groupBy("falls_within", "districtName").agg(_count("n"))
    usual = votes.groupBy(F.col("falls_within").alias("force")).agg(F.min_by("districtName", F.struct(-F.col("n"), "districtName")).alias("usual_district"))
    joined = rows.join(broadcast_if_small(usual), F.col("falls_within").eqNullSafe(F.col("force")), "left").drop("force")
    problem = F.when(F.col("districtName") == "", "missing").when(F.col("districtName") != F.col("usual_district"), "conflict")
    return joined.withColumn("problem", problem).where("problem is not null")


# --------------------------------------------------------------------------- reference SQL
# The same results in plain SQL over the raw tables, for the tests.

_DISTRICT = r"regexp_extract(regexp_extract({p}, '[^/]*$'), '^[0-9]{{4}}-[0-9]{{2}}-(.*)-street\.csv$', 1)"
_STREET_COLS = ", ".join(STREET_COLUMNS)

NULL_PROFILE_SQL = " UNION ALL ".join(
    [f"SELECT 'street_reports' AS table_name, '{c}' AS column_name, count(*) AS rows, "
     f"count(*) - count({c}) AS nulls FROM street_reports" for c in STREET_COLUMNS]
    + [f"SELECT 'outcome_reports', '{c}', count(*), count(*) - count({c}) FROM outcome_reports" for c in OUTCOME_COLUMNS]
)
FORCE_MISMATCH_SQL = """
SELECT reported_by, falls_within, count(*) AS rows FROM street_reports
WHERE reported_by IS NOT NULL AND falls_within IS NOT NULL AND reported_by <> falls_within GROUP BY 1, 2
"""
COORDINATE_QUALITY_SQL = f"""
SELECT {_DISTRICT.format(p='source_file')} AS districtName,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
            WHEN TRY_CAST(latitude AS DOUBLE) = 0 AND TRY_CAST(longitude AS DOUBLE) = 0 THEN 'zero'
            ELSE 'ok' END AS status,
       count(*) AS rows
FROM street_reports GROUP BY 1, 2
"""
CRIME_TYPE_VARIANTS_SQL = r"""
SELECT lower(regexp_replace(trim(crime_type, E' \t\n\r\x0B\f'), '\s+', ' ', 'g')) AS canonical_type,
       count(DISTINCT crime_type) AS spellings, count(*) AS rows
FROM street_reports WHERE crime_type IS NOT NULL GROUP BY 1
"""
DUPLICATE_STREET_LINES_SQL = f"""
SELECT {_STREET_COLS}, count(*) AS occurrences FROM street_reports GROUP BY ALL HAVING count(*) > 1
"""
DEDUP_STREET_REPORTS_SQL = f"SELECT DISTINCT {_STREET_COLS} FROM street_reports"
CONFLICTING_CRIME_IDS_SQL = f"""
WITH v AS (
  SELECT {", ".join(c for c in STREET_COLUMNS if c != "source_file")}, count(*) AS n
  FROM street_reports WHERE crime_id IS NOT NULL GROUP BY ALL)
SELECT crime_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions FROM v GROUP BY 1 HAVING count(*) >= 2
"""
CROSS_DISTRICT_IDS_SQL = f"""
SELECT crime_id, count(DISTINCT {_DISTRICT.format(p='source_file')}) AS districts
FROM street_reports WHERE crime_id IS NOT NULL GROUP BY 1 HAVING districts >= 2
"""
REPUBLISHED_CHANGES_SQL = """
SELECT crime_id, count(DISTINCT split_part(source_file, '/', 1)) AS folders,
       count(DISTINCT last_outcome_category) AS outcomes,
       count(DISTINCT last_outcome_category) > 1 AS changed
FROM street_reports WHERE crime_id IS NOT NULL GROUP BY 1 HAVING folders >= 2
"""
LATE_STREET_ROWS_SQL = r"""
SELECT source_file, month, count(*) AS rows FROM street_reports
WHERE regexp_matches(regexp_extract(source_file, '[^/]*$'), '^[0-9]{4}-[0-9]{2}-')
  AND substr(regexp_extract(source_file, '[^/]*$'), 1, 7) <> month
GROUP BY 1, 2
"""
_HEADER_NAMES = r"string_split(regexp_replace(header_line, '\r$', ''), ',')"
FEED_HEADER_CHECK_SQL = f"""
WITH h AS (
  SELECT file_path, CASE WHEN ends_with(file_path, '-street.csv') THEN 'street' ELSE 'outcomes' END AS kind,
         {_HEADER_NAMES} AS names FROM feed_files),
m AS (
  SELECT file_path, kind,
         list_filter(CASE WHEN kind = 'street'
                          THEN ['Crime ID', 'Latitude', 'Longitude', 'Crime type', 'Last outcome category']
                          ELSE ['Crime ID', 'Outcome type'] END,
                     lambda x: NOT list_contains(names, x)) AS missing FROM h)
SELECT file_path, kind, len(missing) = 0 AS conforms, missing FROM m
"""
FEED_COLUMN_ORDER_CHECK_SQL = r"""
WITH h AS (
  SELECT file_path, CASE WHEN ends_with(file_path, '-street.csv') THEN 'street' ELSE 'outcomes' END AS kind,
         list_transform(string_split(header_line, ','),
                        lambda x: trim(regexp_replace(regexp_replace(x, '^\x{FEFF}', ''), '\r$', ''), ' ')) AS names
  FROM feed_files)
SELECT file_path, kind,
       names = CASE WHEN kind = 'street'
         THEN ['Crime ID', 'Month', 'Reported by', 'Falls within', 'Longitude', 'Latitude', 'Location',
               'LSOA code', 'LSOA name', 'Crime type', 'Last outcome category', 'Context']
         ELSE ['Crime ID', 'Month', 'Reported by', 'Falls within', 'Longitude', 'Latitude', 'Location',
               'LSOA code', 'LSOA name', 'Outcome type'] END AS same_layout
FROM h
"""
FILE_ROW_COUNTS_SQL = """
SELECT f.file_path, coalesce(
  CASE WHEN ends_with(f.file_path, '-street.csv') THEN s.n WHEN ends_with(f.file_path, '-outcomes.csv') THEN o.n END,
  0) AS rows
FROM feed_files f
LEFT JOIN (SELECT source_file, count(*) AS n FROM street_reports GROUP BY 1) s ON s.source_file = f.file_path
LEFT JOIN (SELECT source_file, count(*) AS n FROM outcome_reports GROUP BY 1) o ON o.source_file = f.file_path
"""
FEED_COVERAGE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT {_DISTRICT.format(p='file_path')} AS districtName FROM feed_files),
m AS (SELECT strftime(make_date(2017, 1, 1) + INTERVAL (i) MONTH, '%Y-%m') AS month FROM range(24) t(i)),
c AS (SELECT DISTINCT month, {_DISTRICT.format(p='source_file')} AS districtName FROM street_reports)
SELECT m.month, d.districtName FROM d, m
WHERE d.districtName <> ''
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.month = m.month AND c.districtName = d.districtName)
"""
QUARANTINE_BAD_HEADERS_SQL = f"""
WITH chk AS ({FEED_HEADER_CHECK_SQL}),
rows_ AS (SELECT source_file FROM street_reports UNION ALL SELECT source_file FROM outcome_reports)
SELECT c.file_path, c.missing, count(*) AS rows
FROM chk c JOIN rows_ r ON r.source_file = c.file_path
WHERE NOT c.conforms GROUP BY c.file_path, c.missing
"""
DISTRICT_REPAIR_SQL = r"""
WITH rows_ AS (
  SELECT crime_id, month, falls_within, source_file,
         regexp_extract(regexp_extract(source_file, '[^/]*$'), '^[0-9]{4}-[0-9]{2}-(.*)-street\.csv$', 1) AS districtName FROM street_reports),
usual AS (
  SELECT falls_within, districtName AS usual_district FROM rows_ WHERE districtName <> '' GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY falls_within ORDER BY count(*) DESC, districtName) = 1)
SELECT crime_id, month, r.falls_within, source_file, districtName, usual_district, CASE WHEN districtName = '' THEN 'missing' ELSE 'conflict' END AS problem
FROM rows_ r LEFT JOIN usual u ON r.falls_within = u.falls_within WHERE districtName = '' OR districtName <> usual_district
"""
