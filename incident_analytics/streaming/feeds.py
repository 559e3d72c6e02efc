"""The raw feeds read as streams, and the sinks the streaming jobs write to.

A feed stream reads Parquet files of raw rows as they appear under a path, with the
feed's declared schema. Progress (which files were consumed) and operator state
live in a checkpoint folder, so a restarted job continues where it stopped.

Keyed results are kept as a versioned table (see
:mod:`incident_analytics.sources.tables`): each micro-batch merges its changed
keys into the current snapshot and commits a new one, tagged with the batch id. A
batch that is replayed after a failure finds its own tag current and is skipped,
so no change is applied twice, and readers always see a complete snapshot. A
running query removes the snapshots it wrote itself once two newer ones exist.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from incident_analytics.operators.schema_check import require
from incident_analytics.sources import tables


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """A folder is streamed as is; a single file is named by a one-file glob pattern."""
    fs, p = tables.filesystem(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def _has_files(spark: SparkSession, path: str) -> bool:
    fs, p = tables.filesystem(spark, path)
    if not fs.exists(p):
        return False
    if not fs.getFileStatus(p).isDirectory():
        return True
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(p))


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: StructType | None = None,
    label: str = "feed",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet rows under ``path``.

    When ``required`` is given, the columns of the files present at start are
    checked, so a feed missing a required column fails before the stream begins.
    """
    if required is not None and _has_files(spark, path):
        require(spark.read.parquet(path), required, label=label)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_stream_path(spark, path))


class _Snapshots:
    """Commits snapshots of one versioned table and retires the ones it wrote itself.

    After each commit, snapshots this writer made earlier than the previous one are
    removed: the current and the previous snapshot stay readable, storage stays at
    about two copies of the table, and nothing another run wrote is touched.
    """

    KEEP = 2

    def __init__(self, root: str):
        self.root = root
        self.written: list[str] = []

    def commit(self, df: DataFrame, tag: str) -> None:
        spark = df.sparkSession
        self.written.append(tables.write_snapshot(df, self.root, tag))
        while len(self.written) > self.KEEP:
            old = self.written.pop(0)
            fs, path = tables.filesystem(spark, old)
            fs.delete(path, True)


def merge_keyed(root: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each batch into the versioned table at ``root``.

    Rows of the batch replace the current rows with the same ``keys`` (NULL equal to
    NULL); other rows are kept.
    """
    snapshots = _Snapshots(root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag = f"b{batch_id}"
        current = tables.current_snapshot(spark, root)
        if current is not None and current[1] == tag:
            return
        if current is None:
            merged = batch
        else:
            old = spark.read.parquet(current[0])
            changed = batch.select(*[batch[k].alias(f"_k{i}") for i, k in enumerate(keys)])
            same_key = reduce(lambda a, b: a & b, [old[k].eqNullSafe(changed[f"_k{i}"]) for i, k in enumerate(keys)])
            merged = old.join(changed, same_key, "left_anti").unionByName(batch)
        snapshots.commit(merged, tag)

    return apply


def replace_all(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that commits each batch as the table's new snapshot."""
    snapshots = _Snapshots(root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = f"b{batch_id}"
        current = tables.current_snapshot(batch.sparkSession, root)
        if current is not None and current[1] == tag:
            return
        snapshots.commit(batch, tag)

    return apply


def read_current(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The current snapshot of a versioned table (empty, with ``schema``, before the first commit)."""
    current = tables.current_snapshot(spark, root)
    if current is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(current[0])


def run_until_consumed(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to consume everything present at its start."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
