"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup side may have to be sent whole to every task.
BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows (counted first).

    Meant for lookup tables whose size follows from the domain (per district, per
    crime type): the count proves the bound before every task receives a copy; a
    larger table is left to an ordinary shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
