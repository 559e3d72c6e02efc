"""Tables on storage: the folder of input tables, the published table, and where jobs write.

* A *tables folder* holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
* The published crime table is written as Parquet by default, or as JSON Lines, and
  read back with a declared schema so that a column that is NULL in every row
  still exists and no pass over the data is spent on inference.
* Jobs that must write (exports, quarantines, streams) default to a folder under the
  cluster's shared checkpoint folder (``spark.checkpoint.dir``), never a
  machine-local one. Only a local-mode session with no such folder gets a private
  temporary folder, created once per process.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from incident_analytics.sources.feeds import RECORD_SCHEMA

STREET_TABLE = "street_reports"
OUTCOME_TABLE = "outcome_reports"
RECORDS_TABLE = "crime_records"
FILES_TABLE = "feed_files"

FORMATS = ("parquet", "json")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_street_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, STREET_TABLE)


def read_outcome_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, OUTCOME_TABLE)


def read_records_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, RECORDS_TABLE)


def read_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, FILES_TABLE)


# --------------------------------------------------------------------------- output locations

_LOCAL_FALLBACK: dict[str, str] = {}


def _strip_scheme(path: str) -> str:
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def _normalise(path: str) -> str:
    p = _strip_scheme(path)
    if "://" in p:
        return p.rstrip("/")
    return os.path.normpath(os.path.abspath(p))


def _inside(child: str, parent: str) -> bool:
    return child == parent or child.startswith(parent.rstrip("/") + "/")


def check_output_location(out: str, inputs: list[str]) -> None:
    """Refuse an output location that is, lies inside, or contains an input location.

    Writing with overwrite there would delete or corrupt the input before it is read.
    """
    o = _normalise(out)
    for i in inputs:
        n = _normalise(i)
        if _inside(o, n) or _inside(n, o):
            raise ValueError(f"output location {out!r} overlaps the input location {i!r}")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, which also holds this library's job outputs.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder set on the context).
    When neither is set and the session runs in local mode, a private temporary
    folder is created once per process and set as the checkpoint folder; any other
    session must name a shared folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # The context adds a per-application subfolder; outputs go beside it so that
        # a later run finds and replaces them.
        return current.rstrip("/").rsplit("/", 1)[0]
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if master not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[master] = tempfile.mkdtemp(prefix="incident-analytics-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[master] + "/checkpoints")
    return _LOCAL_FALLBACK[master]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base + "/checkpoints")


# Part of every default output folder. Raise it when jobs change how they lay out what they keep there.
LAYOUT = "v1"


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable default output folder for ``job`` over the given inputs.

    The same job over the same inputs always gets the same folder: a re-run replaces
    the earlier output, and a restarted stream resumes from its saved progress.
    """
    digest = hashlib.sha256("\n".join(_normalise(i) for i in inputs).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/incident_analytics/{LAYOUT}/{job}/{digest}"


# --------------------------------------------------------------------------- the published table

def write_table(df: DataFrame, path: str, format: str = "parquet", partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` to ``path``, replacing what is there. Returns ``path``.

    The write is one Spark job: tasks write their files and the job commits them,
    so a failed task is retried without duplicating rows.
    """
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, got {format!r}")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    getattr(writer, format)(path)
    return path


def read_table(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    schema: StructType | None = RECORD_SCHEMA,
    alphabetical: bool = False,
) -> DataFrame:
    """Read a table written by :func:`write_table`.

    With a ``schema`` (the crime record by default) nothing is inferred: JSON keys
    that never occur come back as NULL columns. ``schema=None`` infers it instead.
    ``alphabetical`` orders the columns by name, the order JSON inference gives.
    """
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, got {format!r}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = getattr(reader, format)(path)
    if schema is not None:
        df = df.select(*[F.col(f.name) for f in schema.fields])
    if alphabetical:
        df = df.select(*sorted(df.columns))
    return df


def read_any_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Any table in ``path``, with the columns it has.

    JSON Lines that hold the published crime table, which never lacks its text columns, are read with that table's schema;
    only other JSON tables take a pass to find their columns.
    """
    if format != "json":
        return read_table(spark, path, format, schema=None)
    keys = spark.read.text(path).limit(1).select(F.json_object_keys("value").alias("keys")).first()
    never_null = {f.name for f in RECORD_SCHEMA.fields if f.dataType.simpleString() == "string"}
    published = keys is not None and never_null <= set(keys["keys"] or ()) <= set(RECORD_SCHEMA.names)
    return read_table(spark, path, format, schema=RECORD_SCHEMA if published or keys is None else None)


# --------------------------------------------------------------------------- versioned tables
# A versioned table is a folder of complete snapshots, ``<root>/snapshot-<n>-<tag>``.
# A snapshot counts only once its write job has committed (Spark's ``_SUCCESS``
# marker), so readers never see a half-written table: a stopped run leaves the
# previous snapshot as the current one, and a restart writes a fresh snapshot.

def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_snapshots(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """``(number, tag, committed)`` for every snapshot folder under ``root``, oldest first."""
    fs, p = filesystem(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot-"):
            number, _, tag = name[len("snapshot-"):].partition("-")
            if number.isdigit():
                done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                out.append((int(number), tag, done))
    return sorted(out)


def current_snapshot(spark: SparkSession, root: str) -> tuple[str, str] | None:
    """``(path, tag)`` of the newest committed snapshot, or None."""
    done = [(n, t) for n, t, ok in list_snapshots(spark, root) if ok]
    if not done:
        return None
    n, t = done[-1]
    return f"{root.rstrip('/')}/snapshot-{n:08d}-{t}", t


def write_snapshot(df: DataFrame, root: str, tag: str) -> str:
    """Write ``df`` as a new snapshot numbered after every existing folder; returns its path."""
    spark = df.sparkSession
    taken = [n for n, _, _ in list_snapshots(spark, root)]
    n = (max(taken) + 1) if taken else 1
    path = f"{root.rstrip('/')}/snapshot-{n:08d}-{tag}"
    df.write.mode("errorifexists").parquet(path)
    return path


def file_states(spark: SparkSession, dfs: list[DataFrame]) -> list[str]:
    """Path, size and modification time of every file behind ``dfs``, sorted; each folder is listed once."""
    files = {f for df in dfs for f in df.inputFiles()}
    found = []
    for folder in {f.rpartition("/")[0] for f in files}:
        fs, path = filesystem(spark, folder)
        found += [f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}" for st in fs.listStatus(path)]
    paths = {str(filesystem(spark, f)[1]) for f in files}
    return sorted(x for x in found if x.rsplit("|", 2)[0] in paths)


def input_fingerprint(spark: SparkSession, dfs: list[DataFrame]) -> str:
    """A short digest of the files behind ``dfs``, from their metadata alone."""
    return hashlib.sha256("\n".join(file_states(spark, dfs)).encode()).hexdigest()[:16]


def row_fingerprint(dfs: list[DataFrame]) -> str:
    """A short digest of the rows of ``dfs``, the same for the same rows in any order and in any files."""
    parts = []
    for df in dfs:
        columns = [F.col(f"`{c}`") for c in sorted(df.columns)]
        hashes = [F.xxhash64(F.lit(seed), *columns) for seed in (1, 2)]
        parts.append(df.agg(F.count(F.lit(1)), *[F.sum(h.cast("decimal(38,0)")) for h in hashes]).first())
    return hashlib.sha256(repr([tuple(map(str, p)) for p in parts]).encode()).hexdigest()[:16]


def resumable_dir(spark: SparkSession, job: str, tables_dir: str, names: list[str]) -> str:
    """The folder where ``job`` goes on with the named tables as files are added to them.

    The files seen so far are recorded there. If one of them has changed or is gone, what was read can't be taken back: the job
    gets a new folder and so starts from the first row.
    """
    now = set(file_states(spark, [read_named(spark, tables_dir, n) for n in names]))
    base = job_dir(spark, job, tables_dir)
    fs, path = filesystem(spark, base)
    runs = sorted(int(st.getPath().getName()[4:]) for st in fs.listStatus(path)) if fs.exists(path) else [0]
    run = f"{base}/run-{runs[-1]}"
    seen = {r.file for r in spark.read.schema("file string").parquet(f"{run}/seen").collect()} if runs[-1] else {""}
    if not seen <= now:
        run, seen = f"{base}/run-{runs[-1] + 1}", set()
    if now - seen or not seen:
        spark.createDataFrame([(f,) for f in sorted(now - seen)], "file string").coalesce(1).write.mode("append").parquet(f"{run}/seen")
    return run
