"""Writing feed rows as a download root: one CSV file per source file, at its own path and with its own header.

Spark writes the files, so no row passes through the driver and a repeated task leaves one copy of its
file. The driver only moves each finished file to its place.
"""

from __future__ import annotations

import base64
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_analytics.operators.headers import cleaned_names
from incident_analytics.operators.joins import broadcast_if_small
from incident_analytics.sources.feeds import COLUMN_FOR_HEADER
from incident_analytics.sources.tables import filesystem

#: Rows that a task sorts and writes, and the number of tasks up to which Spark shuffles lines without holding them in memory.
TASK_ROWS, MAX_TASKS = 250_000, 200


def csv_field(value: Column) -> Column:
    """Text as one CSV field: NULL is empty, and quotes are put where a comma, a quote, or a line break needs them."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(value.rlike('[",\r\n]'), quoted).otherwise(value), F.lit(""))


def tasks_for(rows: int, least: int) -> int:
    """Tasks that write so many rows: more for more rows, ``least`` at the least."""
    return max(least, min(rows // TASK_ROWS, MAX_TASKS))


def write_feed_files(rows: DataFrame, files: DataFrame, root: str) -> str:
    """Write ``rows`` of one feed as the CSV files that ``files`` lists, under the folder ``root``. Returns ``root``.

    ``files`` has ``file_path`` and ``header_line``. Each row goes to the file that its ``source_file`` names, every value
    under its own column's name in that file's header, whatever the case; values whose column the header lacks are left out.
    A listed file without rows has only its header; rows of unlisted files are not written. Rows of a file are in
    alphabetical order. A file that exists already is not replaced but an error.
    """
    spark = rows.sparkSession
    headers = files.select(F.col("file_path").alias("path"), "header_line")
    present = {h.lower(): c for h, c in COLUMN_FOR_HEADER.items() if c in rows.columns}
    # Each header is matched with the columns once, and each value made a field once; a row then only looks its fields up.
    known = F.array(*map(F.lit, present))
    named = headers.select("path", F.transform(cleaned_names("header_line"), lambda name: (F.array_position(known, F.lower(name)) - 1).cast("int")).alias("places"))
    fields = rows.select("source_file", F.array(*[csv_field(F.col(c)) for c in present.values()]).alias("fields"))
    line = F.array_join(F.transform("places", lambda place: F.get("fields", place)), ",", "")
    lines = fields.join(broadcast_if_small(named), F.col("source_file") == F.col("path")).select("path", F.lit(1).alias("place"), line.alias("value"))
    lines = headers.select("path", F.lit(0).alias("place"), F.col("header_line").alias("value")).unionByName(lines)

    fs, _ = filesystem(spark, root)
    # A file is written by the one task that gets all its lines, in a folder whose name spells the file's path.
    written = f"{root.rstrip('/')}-{uuid.uuid4().hex}"
    spelt = F.coalesce(F.translate(F.base64(F.encode("path", "UTF-8")), "/+=\r\n", "_-"), F.lit(""))
    # Not more tasks than needed, as opening files takes longer than filling them, but enough to sort each one's lines in memory.
    tasks = tasks_for(rows.count(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    whole = lines.select(spelt.alias("spelt"), "place", "value").repartition(tasks, "spelt").sortWithinPartitions("spelt", "place", "value")
    whole.select("spelt", "value").write.partitionBy("spelt").text(written)
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for folder in fs.listStatus(path_of(written)):
        if folder.isDirectory():
            name = folder.getPath().getName().removeprefix("spelt=")
            path = base64.urlsafe_b64decode(name + "=" * (-len(name) % 4)).decode()
            part = next(f.getPath() for f in fs.listStatus(folder.getPath()) if f.getPath().getName().startswith("part-"))
            place = path_of(f"{root.rstrip('/')}/{path}")
            fs.mkdirs(place.getParent())
            if fs.exists(place) or not fs.rename(part, place):
                raise FileExistsError(f"{place} exists already or can't be written")
    fs.delete(path_of(written), True)
    return root
