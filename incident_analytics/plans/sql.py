"""SQL over the published crime table, registered under the name ``data``.

:func:`register` exposes a table to SQL with its columns in alphabetical order,
the order users' ``SELECT *`` queries have always seen. :func:`run` executes a text
of one or more statements, or a list of such texts, and returns the last result.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from incident_analytics.sources import tables

VIEW = "data"

PREVIEW_SQL = "SELECT * FROM data LIMIT 10;"
MISSING_DISTRICT_SQL = "SELECT COUNT(*) AS count FROM data WHERE districtName IS NULL OR districtName = '';"
# An example of an ad-hoc question: how many distinct identified crimes north of
# latitude 52 ended with each outcome.
ADHOC_EXAMPLE = [
    "SELECT * FROM data LIMIT 1",
    "SELECT lastOutcome, count(DISTINCT crimeId) AS crimes FROM data "
    "WHERE latitude > 52 AND crimeId <> 'None' GROUP BY lastOutcome;",
]


def register(df: DataFrame, name: str = VIEW) -> DataFrame:
    """Register ``df`` for SQL as ``name`` (a session view), columns in alphabetical order."""
    ordered = df.select(*sorted(df.columns))
    ordered.createOrReplaceTempView(name)
    return ordered


# What a semicolon may stand in without ending a statement: quoted text (a backslash or a second quote keeps it
# open), raw text (only a quote ends it), names in back quotes, and comments. Block comments may nest.
_PIECE = re.compile(
    r"""(?P<raw>(?<!\w)[rR](?:'[^']*'|"[^"]*"))
      | (?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`)
      | (?P<line>--[^\r\n]*)
      | (?P<block>/\*)
      | (?P<end>;)
      | (?P<other>[^'"`;/\-rR\s]+|\s+|.)""",
    re.DOTALL | re.VERBOSE,
)
_BLOCK_EDGE = re.compile(r"/\*|\*/")


def split_statements(text: str) -> list[str]:
    """The statements of a SQL text, without the semicolons between them.

    Semicolons inside quotes and comments separate nothing. Statements that are empty or hold only comments are left
    out; comments inside others stay. A script block (``BEGIN ... END``) is one statement with all that follows it.
    """
    found, start, at, code = [], 0, 0, ""  # code: the statement so far without comments
    while at < len(text):
        piece = _PIECE.match(text, at)
        at = piece.end()
        if piece.lastgroup == "block":
            depth = 1
            while depth and (edge := _BLOCK_EDGE.search(text, at)):
                at, depth = edge.end(), depth + (1 if edge.group() == "/*" else -1)
            at = len(text) if depth else at  # an open comment runs to the end
        elif piece.lastgroup == "end":
            if re.match(r"begin\b", code, re.IGNORECASE):
                break
            if code:
                found.append(text[start : piece.start()].strip())
            start, code = at, ""
        elif piece.lastgroup != "line":
            code = (code + piece.group()).lstrip()
    return [*found, text[start:].strip()] if code else found


def run(spark: SparkSession, statements: str | Sequence[str]) -> DataFrame:
    """Run the statements of one or more SQL texts in order, in one session, and return the last result.

    Every statement before the last is carried out in full, queries too, so the run stops at the first one that fails.
    """
    items = [s for text in ([statements] if isinstance(statements, str) else statements) for s in split_statements(text)]
    if not items:
        raise ValueError("no SQL statement given")
    for statement in items[:-1]:
        result = spark.sql(statement)
        if result.columns:
            result.write.format("noop").mode("overwrite").save()
    return spark.sql(items[-1])


def register_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register(tables.read_records_table(spark, tables_dir))


def sql_view_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the published table as ``data`` and select all of it."""
    register_tables(spark, tables_dir)
    return run(spark, "SELECT * FROM data")


def sql_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented preview: any ten rows of the published table."""
    register_tables(spark, tables_dir)
    return run(spark, PREVIEW_SQL)


def sql_missing_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented data-quality query: rows whose district is NULL or empty."""
    register_tables(spark, tables_dir)
    return run(spark, MISSING_DISTRICT_SQL)


def sql_adhoc(spark: SparkSession, tables_dir: str, statements: str | Sequence[str] = tuple(ADHOC_EXAMPLE)) -> DataFrame:
    """Run user SQL against the published table registered as ``data``; the last result is returned."""
    register_tables(spark, tables_dir)
    return run(spark, statements)


# An example of a script: crimes with a charge, counted per district through a view of its own.
CHARGED_SCRIPT = (
    "CREATE OR REPLACE TEMPORARY VIEW charged AS SELECT DISTINCT crimeId, districtName FROM data "
    "WHERE lastOutcome = 'Suspect charged' AND crimeId <> 'None'; /* ids; each once */ "
    "SELECT districtName, COUNT(*) AS crimes, 'id;district' AS counted FROM charged GROUP BY districtName;"
)


def sql_script(spark: SparkSession, tables_dir: str, text: str = CHARGED_SCRIPT) -> DataFrame:
    """Run one SQL text of several statements against the published table registered as ``data``; the last result is returned."""
    register_tables(spark, tables_dir)
    return run(spark, text)


# --------------------------------------------------------------------------- reference SQL
# The same results in plain SQL over ``crime_records``.

SQL_VIEW_REGISTER_SQL = """
SELECT crimeId, crimeType, districtName, lastOutcome, latitude, longitude FROM crime_records
"""
SQL_MISSING_DISTRICT_SQL = """
SELECT count(*) AS count FROM crime_records WHERE districtName IS NULL OR districtName = ''
"""
SQL_ADHOC_SQL = """
SELECT lastOutcome, count(DISTINCT crimeId) AS crimes FROM crime_records
WHERE latitude > 52 AND crimeId <> 'None' GROUP BY lastOutcome
"""
SQL_SCRIPT_SQL = """
SELECT districtName, count(DISTINCT crimeId) AS crimes, 'id;district' AS counted FROM crime_records
WHERE lastOutcome = 'Suspect charged' AND crimeId <> 'None' GROUP BY districtName
"""
