"""The two raw feeds, street crimes and outcomes, and their typed projections.

Each feed is available in two forms with the same column names:

* monthly CSV files under a download root, ``<root>/<folder>/<YYYY-MM>-<district>-street.csv``
  and ``...-outcomes.csv``, read with :func:`read_street_csv` / :func:`read_outcomes_csv`;
* a table of those rows (one Parquet dataset per feed), read with
  :func:`read_street_table` / :func:`read_outcome_table`.

In both forms every field is a string, an empty field is NULL, and ``source_file``
is the path of the file a row came from, relative to the download root. The only
link between a row and its district is that file name.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType, StructField, StructType

from incident_analytics.functions.columns import district_from_path, strict_double
from incident_analytics.operators.schema_check import require

# Column names in a street file's header, in the standard order.
STREET_HEADER = [
    "Crime ID", "Month", "Reported by", "Falls within", "Longitude", "Latitude", "Location",
    "LSOA code", "LSOA name", "Crime type", "Last outcome category", "Context",
]
# Column names in an outcomes file's header, in the standard order.
OUTCOME_HEADER = STREET_HEADER[:9] + ["Outcome type"]

# Header names the export needs, checked by exact name.
STREET_HEADER_REQUIRED = ["Crime ID", "Latitude", "Longitude", "Crime type", "Last outcome category"]
OUTCOME_HEADER_REQUIRED = ["Crime ID", "Outcome type"]

# Header name -> column name in the raw tables.
COLUMN_FOR_HEADER = {
    "Crime ID": "crime_id", "Month": "month", "Reported by": "reported_by",
    "Falls within": "falls_within", "Longitude": "longitude", "Latitude": "latitude",
    "Location": "location", "LSOA code": "lsoa_code", "LSOA name": "lsoa_name",
    "Crime type": "crime_type", "Last outcome category": "last_outcome_category",
    "Context": "context", "Outcome type": "outcome_type",
}

STREET_COLUMNS = [COLUMN_FOR_HEADER[h] for h in STREET_HEADER] + ["source_file"]
OUTCOME_COLUMNS = [COLUMN_FOR_HEADER[h] for h in OUTCOME_HEADER] + ["source_file"]


def _strings(names: list[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


STREET_SCHEMA = _strings(STREET_COLUMNS)
OUTCOME_SCHEMA = _strings(OUTCOME_COLUMNS)

# Columns each raw table must carry for the export.
STREET_REQUIRED = _strings(["crime_id", "latitude", "longitude", "crime_type", "last_outcome_category", "source_file"])
OUTCOME_REQUIRED = _strings(["crime_id", "outcome_type"])
OUTCOME_REQUIRED_DATED = _strings(["crime_id", "month", "outcome_type"])

# The published crime record.
RECORD_SCHEMA = StructType([
    StructField("crimeId", StringType(), True),
    StructField("districtName", StringType(), True),
    StructField("latitude", DoubleType(), True),
    StructField("longitude", DoubleType(), True),
    StructField("crimeType", StringType(), True),
    StructField("lastOutcome", StringType(), True),
])
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


# --------------------------------------------------------------------------- CSV files

# Columns of a file are read by position first; a file may have this many.
MAX_CSV_COLUMNS = 40


def clean_header_name(name: str | None) -> str:
    """A header name without a leading byte-order mark, a trailing carriage return and surrounding spaces."""
    return (name or "").removeprefix("\ufeff").removesuffix("\r").strip(" ")


def scan_csv(spark: SparkSession, glob: str, names: Sequence[str], required: Sequence[str] = (), strict: bool = True) -> DataFrame:
    """Every CSV file matching ``glob``, each bound by its own header.

    Returns the columns ``names`` as strings, and ``_file_path``, ``_missing`` and ``_is_header``. A name that a
    file lacks is NULL in its rows; names compare exactly once :func:`clean_header_name` has cleaned them. Column
    order, other columns and other files' headers never matter. Empty fields are NULL, blank lines are skipped,
    short rows are padded with NULL, and quoted fields may hold line breaks.

    A file that lacks a ``required`` name fails the job if ``strict``, naming file and columns. Otherwise all its
    rows carry the missing names in ``_missing`` (NULL in good files), and so does one more row for the file itself,
    marked ``_is_header``, so that a file without rows is reported too.

    A file is read whole, by one task, in one pass: its first row names the columns of those that follow.
    """
    names, required = list(names), list(required)
    positions = [f"_c{i}" for i in range(MAX_CSV_COLUMNS + 1)]
    cells = spark.read.schema(_strings(positions)).csv(glob, header=False, multiLine=True, escape='"', lineSep="\n")

    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, name, where, missing, returns = None, None, [], None, False
        for batch in batches:
            paths = batch.column(0)
            # Rows of one file follow one another: each run of equal paths is cut out and bound at once.
            starts = [0, *(i + 1 for i in pc.indices_nonzero(pc.not_equal(paths[1:], paths[:-1])).to_pylist())]
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                path = paths[start].as_py()
                if path != current:
                    current, name = path, unquote(path)  # Spark gives paths as URIs
                    raw = [c[start].as_py() for c in batch.columns[1:]]
                    header, returns = list(map(clean_header_name, raw)), any(x and x.endswith("\r") for x in raw)
                    if header[-1]:
                        raise ValueError(f"{name} has more than {MAX_CSV_COLUMNS} columns")
                    missing = [n for n in required if n not in header] or None
                    if missing and strict:
                        raise ValueError(f"{name} lacks the required column(s) {', '.join(missing)}")
                    where = [header.index(n) if n in header else None for n in names]
                    if missing:
                        yield bound([pa.nulls(1, pa.string())] * len(names), name, missing, True, 1)
                    start += 1
                rows = batch.slice(start, end - start)
                if returns:  # its lines may end with a carriage return too, and blank ones hold nothing else
                    blank = pc.and_(pc.fill_null(pc.equal(rows.column(1), "\r"), False), pc.is_null(rows.column(2)))
                    rows = rows.filter(pc.invert(blank))
                if rows.num_rows:
                    values = [pa.nulls(rows.num_rows, pa.string()) if i is None else rows.column(i + 1) for i in where]
                    if returns:
                        values = [pc.replace_substring_regex(v, r"\r\z", "") for v in values]
                    yield bound(values, name, missing, False, rows.num_rows)

    def bound(columns, path, missing, is_header, n):
        rest = [pa.array([path] * n), pa.array([missing] * n, pa.list_(pa.string())), pa.array([is_header] * n)]
        return pa.RecordBatch.from_arrays([*columns, *rest], names=[*slots, "_file_path", "_missing", "_is_header"])

    # Names may hold any character, so they are given at the end only.
    slots = [f"v{i}" for i in range(len(names))]
    schema = _strings([*slots, "_file_path"]).add("_missing", ArrayType(StringType())).add("_is_header", BooleanType())
    rows = cells.select(F.col("_metadata.file_path"), *positions).mapInArrow(bind, schema)
    return rows.select(*[F.nullif(F.col(v), F.lit("")).alias(n) for v, n in zip(slots, names)], "_file_path", "_missing", "_is_header")


def scan_feed(spark: SparkSession, root: str, kind: str, strict: bool = True) -> DataFrame:
    """Rows of every ``<root>/*/*-<kind>.csv`` file in the raw table's shape, plus ``missing`` and ``is_header`` of :func:`scan_csv`.

    ``kind`` is ``street`` or ``outcomes``.
    """
    header, required = {
        "street": (STREET_HEADER, STREET_HEADER_REQUIRED), "outcomes": (OUTCOME_HEADER, OUTCOME_HEADER_REQUIRED),
    }[kind]
    df = scan_csv(spark, f"{root.rstrip('/')}/*/*-{kind}.csv", header, required, strict)
    # Path relative to the download root: the folder and the file name.
    source = F.regexp_extract(F.col("_file_path"), r"([^/]+/[^/]+)$", 1).alias("source_file")
    cols = [F.col(f"`{h}`").alias(COLUMN_FOR_HEADER[h]) for h in header]
    return df.select(*cols, source, F.col("_missing").alias("missing"), F.col("_is_header").alias("is_header"))


def read_street_csv(spark: SparkSession, root: str) -> DataFrame:
    """Street rows of every ``<root>/*/*-street.csv`` file, in the raw table's shape; a file without a required column fails the job."""
    return scan_feed(spark, root, "street").select(*STREET_COLUMNS)


def read_outcomes_csv(spark: SparkSession, root: str) -> DataFrame:
    """Outcome rows of every ``<root>/*/*-outcomes.csv`` file, in the raw table's shape; a file without a required column fails the job."""
    return scan_feed(spark, root, "outcomes").select(*OUTCOME_COLUMNS)


# --------------------------------------------------------------------------- typed records

def to_incidents(street: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Street rows as crime records.

    Keeps and renames six columns: the district comes from the file name, the two
    coordinates are read as doubles (a non-number fails the job), and nothing else
    is changed, trimmed or filled. Columns named in ``extra`` are carried along.
    """
    require(street, STREET_REQUIRED, label="street feed")
    return street.select(
        F.col("crime_id").alias("crimeId"),
        district_from_path("source_file").alias("districtName"),
        strict_double("latitude", "latitude").alias("latitude"),
        strict_double("longitude", "longitude").alias("longitude"),
        F.col("crime_type").alias("crimeType"),
        F.col("last_outcome_category").alias("lastOutcome"),
        *[F.col(c) for c in extra],
    )


def to_outcomes(outcomes: DataFrame, keep_month: bool = False) -> DataFrame:
    """Outcome rows as ``(crimeId, outcomeType)`` records, plus ``month`` on request."""
    required = OUTCOME_REQUIRED_DATED if keep_month else OUTCOME_REQUIRED
    require(outcomes, required, label="outcome feed")
    cols = [F.col("crime_id").alias("crimeId"), F.col("outcome_type").alias("outcomeType")]
    if keep_month:
        cols.append(F.col("month"))
    return outcomes.select(*cols)
