"""Checks on the header line of each downloaded feed file.

The listing of downloaded files carries each file's raw first line. Two checks run
on it, both as column expressions over the listing (no file is opened):

* :func:`header_check` - the export's own rule: the header, after removing one
  trailing carriage return, is split on commas and the required names are looked
  up exactly as written (case, spaces and a byte-order mark all count).
* :func:`layout_check` - whether the names, each cleaned of a byte-order mark, a
  carriage return and surrounding spaces, are exactly the standard layout, in
  order. A file that fails would misbind values if its columns were read by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_analytics.sources.feeds import (
    OUTCOME_HEADER,
    OUTCOME_HEADER_REQUIRED,
    STREET_HEADER,
    STREET_HEADER_REQUIRED,
)


def file_kind(path: str | Column) -> Column:
    """'street' for a name ending in ``-street.csv``, otherwise 'outcomes'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.when(p.endswith("-street.csv"), F.lit("street")).otherwise(F.lit("outcomes"))


def _text_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def header_names(header_line: str | Column) -> Column:
    """Header names as written, after removing one trailing carriage return."""
    h = F.col(header_line) if isinstance(header_line, str) else header_line
    return F.split(F.regexp_replace(h, r"\r\z", ""), ",", -1)


def missing_required(kind: Column, names: Column) -> Column:
    """Required names absent from ``names``, in the order they are required."""
    required = F.when(kind == "street", _text_array(STREET_HEADER_REQUIRED)).otherwise(
        _text_array(OUTCOME_HEADER_REQUIRED)
    )
    return F.filter(required, lambda x: ~F.array_contains(names, x))


def header_check(files: DataFrame) -> DataFrame:
    """One row per listed file: ``file_path, kind, conforms, missing``."""
    kind = file_kind("file_path")
    missing = missing_required(kind, header_names("header_line"))
    return files.select(
        "file_path",
        kind.alias("kind"),
        (F.size(missing) == 0).alias("conforms"),
        missing.alias("missing"),
    )


def cleaned_names(header_line: str | Column) -> Column:
    """Header names, each without a leading byte-order mark, a trailing CR and surrounding spaces."""

    def clean(x: Column) -> Column:
        x = F.regexp_replace(x, "^\ufeff", "")
        x = F.regexp_replace(x, r"\r\z", "")
        return F.regexp_replace(x, r"^ +| +$", "")

    h = F.col(header_line) if isinstance(header_line, str) else header_line
    return F.transform(F.split(h, ",", -1), clean)


def layout_check(files: DataFrame) -> DataFrame:
    """One row per listed file: ``file_path, kind, same_layout``."""
    kind = file_kind("file_path")
    names = cleaned_names("header_line")
    standard = F.when(kind == "street", _text_array(STREET_HEADER)).otherwise(_text_array(OUTCOME_HEADER))
    return files.select("file_path", kind.alias("kind"), (names == standard).alias("same_layout"))
