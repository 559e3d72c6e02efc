"""Reading the corpus tables and keeping intermediate ones where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from incident_analytics.sources.tables import filesystem, read_named, shared_dir

#: Folders that this process has written and not removed, and the tables read from them.
_written: dict[str, DataFrame | None] = {}


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "documents")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the shared folder, and read back.

    Cuts the lineage: what follows can be recomputed from these files when an executor is
    lost, and Python work before the cut runs once however often the result is used. The
    folder (``<shared>/llm/<label>-<random>``) stays until :func:`remove_saved` is called.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm/{label}-{uuid.uuid4().hex}"
    _written[path] = None
    df.write.option("compression", "zstd").parquet(path)
    table = _written[path] = spark.read.schema(df.schema).parquet(path)
    return table


def remove(table: DataFrame) -> None:
    """Delete one table that :func:`saved` returned, when no result still reads it."""
    path = next(path for path, df in _written.items() if df is table)
    del _written[path]
    fs, folder = filesystem(table.sparkSession, path)
    fs.delete(folder, True)


def remove_saved(spark: SparkSession) -> int:
    """Delete all tables that :func:`saved` has written in this process, and return their number.

    Results of corpus jobs are read from such tables, so write or collect a result before.
    """
    removed = 0
    while _written:
        fs, path = filesystem(spark, _written.popitem()[0])
        removed += fs.delete(path, True)
    return removed
