"""Column expressions shared by the jobs.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so the
expressions stay inside whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A street file is named <YYYY-MM>-<district>-street.csv; the district may itself
# contain hyphens, so the group is greedy up to the final "-street.csv".
DISTRICT_PATTERN = r"^[0-9]{4}-[0-9]{2}-(.*)-street\.csv$"

# A file name that starts with the month it was published for.
FILE_MONTH_PATTERN = r"^([0-9]{4}-[0-9]{2})-"

# Crime months and the span that monthly series cover.
SERIES_START = "2017-01"
SERIES_END = "2018-12"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: str | Column) -> Column:
    """The last segment of a slash-separated path."""
    return F.substring_index(_col(path), "/", -1)


def folder(path: str | Column) -> Column:
    """The path up to its first slash (the whole path when it has none)."""
    return F.substring_index(_col(path), "/", 1)


def district_from_path(path: str | Column) -> Column:
    """District encoded in a street file's name; '' when the name lacks that form.

    Only the last path segment is matched, so a folder such as ``dump-2019-02-11/``
    never leaks into the district.
    """
    return F.regexp_extract(file_name(path), DISTRICT_PATTERN, 1)


def file_month(path: str | Column) -> Column:
    """The ``YYYY-MM`` a file name starts with; '' when it has no such prefix."""
    return F.regexp_extract(file_name(path), FILE_MONTH_PATTERN, 1)


def strict_double(c: str | Column, label: str) -> Column:
    """Text read as a double. NULL stays NULL; text that is not a number fails the job.

    The failure does not depend on the session's ANSI setting.
    """
    text = _col(c)
    return F.coalesce(
        text.try_cast("double"),
        F.when(text.isNull(), F.lit(None).cast("double")).otherwise(
            F.raise_error(F.concat(F.lit(f"{label} is not a number: "), text))
        ),
    )


def lenient_double(c: str | Column) -> Column:
    """Text read as a double, NULL when it is missing or not a number."""
    return _col(c).try_cast("double")


def month_index(month: str | Column) -> Column:
    """``YYYY-MM`` as a count of months since year 0, so that differences are calendar months."""
    m = _col(month)
    return F.substring(m, 1, 4).try_cast("int") * 12 + F.substring(m, 6, 2).try_cast("int") - 1


def month_from_index(index: str | Column) -> Column:
    """Inverse of :func:`month_index`."""
    i = _col(index)
    return F.format_string("%04d-%02d", F.floor(i / 12).cast("int"), (F.pmod(i, F.lit(12)) + 1).cast("int"))


def month_span(start: str = SERIES_START, end: str = SERIES_END) -> list[str]:
    """Calendar months from ``start`` to ``end`` inclusive, as ``YYYY-MM`` text."""
    y, m = int(start[:4]), int(start[5:7])
    ey, em = int(end[:4]), int(end[5:7])
    out = []
    while (y, m) <= (ey, em):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """``round(part / whole * 100, 1)``: divide first, then scale, then round half up.

    The order matters: 23 of 80 gives 28.7 this way but 28.8 as ``100 * part / whole``.
    A zero whole gives NULL instead of an error.
    """
    return F.round(F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * 100, 1)


def canonical_text(c: str | Column) -> Column:
    """Surrounding white space removed, inner runs made one space, lower-cased (Unicode rules)."""
    text = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(text, r"(?U)\s+", " "))
