"""Report measures over the published table: counts, shares of the total, rankings.

* :func:`counts` - rows per group of the chosen columns (one row without columns).
* :func:`shares` - each group's share of *all* rows, ``round(count / total * 100, 1)``.
* :func:`ranked` - sorted by the measure, ties broken by the group columns
  (ascending, NULL first), then limited: a top-k or bottom-k report.
* :func:`as_json_rows` - each row as one JSON object text.

Counting is a partial (map-side) aggregation followed by one shuffle of at most one
row per group and task, so a group holding most of the rows costs no more than a
small one. The total for shares is a scalar subquery over the group counts, so the
input is scanned once and the function stays lazy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_analytics.functions.columns import percent_of

KINDS = ("count", "percent")
ORDERS = ("asc", "desc")
DEFAULT_LIMIT = 20


def _check_keys(df: DataFrame, by: Sequence[str]) -> list[str]:
    keys = list(by)
    unknown = [k for k in keys if k not in df.columns]
    if unknown:
        raise ValueError(f"unknown group column(s) {unknown}; the table has {df.columns}")
    return keys


def counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per group as ``count``; without group columns, one row holding the total."""
    keys = _check_keys(df, by)
    measure = F.count(F.lit(1)).alias("count")
    return df.groupBy(*keys).agg(measure) if keys else df.agg(measure)


def shares(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each group's share of all rows as ``percent``; the count itself is dropped.

    Without group columns the result is one row: 100.0, or NULL for an empty table.
    """
    keys = _check_keys(df, by)
    grouped = counts(df, keys)
    if not keys:
        return grouped.select(percent_of(F.col("count"), F.col("count")).alias("percent"))
    total = grouped.agg(F.sum("count")).scalar()
    return grouped.select(*keys, percent_of(F.col("count"), total).alias("percent"))


def ranked(df: DataFrame, measure: str, order: str = "desc", limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Sort by ``measure`` (ties by the other columns, ascending, NULL first) and keep ``limit`` rows.

    With a limit Spark plans a distributed top-k (each task keeps its best rows),
    never a full sort of the input.
    """
    if order not in ORDERS:
        raise ValueError(f"order must be one of {ORDERS}, got {order!r}")
    if measure not in df.columns:
        raise ValueError(f"unknown measure {measure!r}")
    m = F.col(measure)
    keys = [F.col(c).asc_nulls_first() for c in df.columns if c != measure]
    out = df.orderBy(m.desc() if order == "desc" else m.asc(), *keys)
    return out.limit(limit) if limit is not None else out


def report(
    df: DataFrame,
    kind: str,
    by: Sequence[str] = (),
    order: str = "desc",
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Count or percent over ``by``, sorted by the measure and limited."""
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}, got {kind!r}")
    if order not in ORDERS:
        raise ValueError(f"order must be one of {ORDERS}, got {order!r}")
    if limit is not None and limit < 0:
        raise ValueError("limit must not be negative")
    measured = counts(df, by) if kind == "count" else shares(df, by)
    return ranked(measured, kind, order, limit)


def as_json_rows(df: DataFrame, column: str = "json_KPIs") -> DataFrame:
    """Each row as one compact JSON object, members in column order."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias(column))
