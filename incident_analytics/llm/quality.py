"""Quality rules for documents: counts within the text, and lines that a host repeats everywhere.

A line is boilerplate when many different documents of one host carry it, each time
between other lines. Common lines that follow each other, as in menus and footers, form a block, and count by
what surrounds the block. A line that is common because its whole document was copied is not boilerplate: it keeps its
neighbours, or its documents have hardly any text of their own. Copies are left to deduplication.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incident_analytics.llm.storage import saved

MIN_WORDS = 50
#: Most percent of a text's words that may lie in repeated three-word windows.
MAX_REPEAT_PERCENT = 50
#: Different documents of one host from which a line counts as boilerplate.
LINE_LIMIT = 20
#: Least share of those documents that give the line a neighbour of its own, above and below.
MIN_CONTEXT_SHARE = 0.5
#: Documents with a smaller share of their words outside common lines are taken for copies of each other when blocks are judged.
MIN_OWN_SHARE = 0.2
#: A document is depleted when a smaller share of its words is left outside boilerplate lines.
MIN_LEFT_SHARE = 0.3

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
LINE = "struct<pos:int,line:bigint,above:bigint,below:bigint,words:bigint>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeat_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure(text: str) -> tuple[list[int], list[dict]]:
    """The counts of ``COUNTS`` for a text, and its lines that hold words.

    Lines are normalised (lower case, single spaces) and hashed, also those above and below.
    """
    words = text.encode().split()
    seen: set[str] = set()
    n_dup, lines = 0, []
    for pos, line in enumerate(text.split("\n")):
        parts = line.encode().split()
        if parts:
            n_dup += line in seen
            seen.add(line)
            lines.append((pos, xxhash.xxh64_intdigest(b" ".join(parts).decode().lower()) >> 1, len(parts)))
    around = [None, *(h for _, h, _ in lines), None]
    counts = [
        len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), n_dup, repeat_words(words),
    ]
    return counts, [
        {"pos": p, "line": h, "above": a, "below": b, "words": n} for (p, h, n), a, b in zip(lines, around, around[2:])
    ]


def assess(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", line_limit: int = LINE_LIMIT
) -> DataFrame:
    """The quality verdict for every row.

    Columns: the id, ``text_key`` (a hash of host, id and text), the counts ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one), ``n_repeat_words``; ``base_failed`` (under 50 words, or over half of them in repeated
    windows); ``boilerplate`` (positions of boilerplate lines), ``kept``. Kept rows pass the base
    rules and have at least ``MIN_LEFT_SHARE`` of their words outside boilerplate lines.

    Words end at ASCII white space. A NULL text has none and fails. Rows with a NULL host form
    one host. Repeated rows each get a result and count once for line limits. Other columns are not read.
    """
    types = dict(docs.dtypes)
    schema = f"row bigint, id {types[id_col]}, host {types[host_col]}, text_key bigint, text_hash bigint, {', '.join(f'{c} bigint' for c in COUNTS)}, lines array<{LINE}>"
    line_type = pa.list_(pa.struct([("pos", pa.int32()), ("line", pa.int64()), ("above", pa.int64()), ("below", pa.int64()), ("words", pa.int64())]))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = itertools.count(TaskContext.get().partitionId() << 40)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                found = [measure(t.as_py() or "") for t in some.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(itertools.islice(row, some.num_rows), pa.int64()), some.column(0), some.column(1), some.column(3), some.column(4),
                        *(pa.array([c[k] for c, _ in found], pa.int64()) for k in range(len(COUNTS))),
                        pa.array([lines for _, lines in found], line_type),
                    ],
                    names=["row", "id", "host", "text_key", "text_hash", *COUNTS, "lines"],
                )

    source = docs.select(
        F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"),
        text_key(id_col, text_col, host_col).alias("text_key"), F.xxhash64(text_col).alias("text_hash"),
    )
    rows = saved(source.mapInArrow(measured, schema), "quality")
    lines = rows.select("row", "text_hash", "n_words", "host", F.posexplode("lines").alias("at", "found")).select(
        "row", "text_hash", "n_words", "at", "found.*",
        F.xxhash64(F.xxhash64("host", F.lit(0)), "found.line").alias("key")
    )
    varied = [F.count_distinct(c) >= MIN_CONTEXT_SHARE * F.count(c) for c in ("above", "below")]
    common = (
        lines.groupBy("key", "text_hash").agg(F.min("above").alias("above"), F.min("below").alias("below"))
        .groupBy("key").agg(F.count("*").alias("docs"), (varied[0] & varied[1]).alias("varied"))
        .where(F.col("docs") >= line_limit).select("key", "varied")
    )
    shared = saved(lines.drop("line").join(common, "key"), "common-lines")
    row, block = Window.partitionBy("row"), Window.partitionBy("row", "block")
    boilerplate = (
        shared.withColumn("block", F.col("at") - F.row_number().over(row.orderBy("at")))
        .select(
            "key", "text_hash", "varied", F.min_by("above", "at").over(block).alias("above"), F.max_by("below", "at").over(block).alias("below"),
            (F.col("n_words") - F.sum("words").over(row) >= MIN_OWN_SHARE * F.col("n_words")).cast("int").alias("own"),
        )
        .groupBy("key", "text_hash", "varied").agg(F.min("above").alias("above"), F.min("below").alias("below"), F.max("own").alias("own"))
        .groupBy("key", "varied").agg((varied[0] & varied[1] & (F.avg("own") >= MIN_CONTEXT_SHARE)).alias("block_varied"))
        .where("varied OR block_varied").select("key")
    )
    marked = shared.join(boilerplate, "key", "left_semi").groupBy("row").agg(
        F.sum("words").alias("lost"), F.sort_array(F.collect_list("pos")).alias("boilerplate")
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return rows.drop("lines").join(marked, "row", "left").select(
        F.col("id").alias(id_col), "text_key", *COUNTS, base_failed.alias("base_failed"),
        F.coalesce("boilerplate", F.array().cast("array<int>")).alias("boilerplate"),
        (~base_failed & (left >= MIN_LEFT_SHARE * F.col("n_words"))).alias("kept"),
    )


def text_key(id_col: str, text_col: str, host_col: str):
    """A hash that rows share only if host, id and text are equal, or in each the same one is NULL."""
    return F.xxhash64(*[x for c in (host_col, id_col, text_col) for x in (F.col(c).isNull(), F.col(c))])


def keep_good(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", length_col: str = "n_chars"
) -> DataFrame:
    """The rows that :func:`assess` keeps, without their boilerplate lines; columns as given.

    ``length_col``, where the table has it, is set to the new text's length.
    """
    verdicts = assess(docs, id_col, text_col, host_col).where("kept").select(F.col("text_key").alias("__key"), F.col("boilerplate").alias("__drop"))
    kept = docs.withColumn("__key", text_key(id_col, text_col, host_col)).join(verdicts.dropDuplicates(["__key"]), "__key")
    left = F.array_join(F.filter(F.split(text_col, "\n"), lambda line, pos: ~F.array_contains("__drop", pos)), "\n")
    text = F.when(F.size("__drop") > 0, left).otherwise(F.col(text_col))
    out = {c: F.col(c) for c in docs.columns} | {text_col: text}
    if length_col in docs.columns:
        out[length_col] = F.length(text).cast(dict(docs.dtypes)[length_col])
    return kept.select(*[c.alias(n) for n, c in out.items()])
