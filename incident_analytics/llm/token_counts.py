"""Token counts of whole documents, with each distinct pre-token's pieces counted once.

No piece of a SentencePiece BPE vocabulary holds a space after another character, so a text
can be cut before every space that follows a non-space: the parts, its pre-tokens, are split
into pieces independently, and a document's count is the sum over its pre-tokens.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pre-tokens in the head table, which every task holds; the rest of the vocabulary is joined by shuffle.
HEAD_SIZE = 200_000
#: Distinct pre-tokens that a task counts before it passes its commonest on.
COUNTED_AT_ONCE = 1_000_000

SPACED = re.compile(" +[^ ]*")


def pretokens(text: str) -> list[str]:
    """The independent parts of a text, each without the one space that precedes it."""
    text = text.replace("▁", " ")  # the model's own sign for a space
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [part[1:] for part in SPACED.findall(" " + text)]
    return text.split(" ")


@functools.lru_cache(maxsize=2)
def _model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def count_pieces(parts: list[str], model_path: str) -> list[int]:
    """The pieces of each pre-token; an empty one stands for the space before it."""
    return [len(ids) or 1 for ids in _model(model_path).encode(parts, num_threads=1)]


def _common_pretokens(docs: DataFrame, text_col: str, size: int) -> list[str]:
    """About the ``size`` most frequent pre-tokens of the whole corpus.

    Each task passes on its commonest ones only. Which pre-tokens make the list affects
    where a pre-token is counted, not any count.
    """

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def out():
            top = [x for x in counts.most_common(size) if x[1] > 1]
            return pa.RecordBatch.from_pydict({"part": [x[0] for x in top], "n": [x[1] for x in top]}, pa.schema([("part", pa.string()), ("n", pa.int64())]))

        for batch in batches:
            for text in batch.column(0):
                counts.update(pretokens(text.as_py() or ""))
                if len(counts) > COUNTED_AT_ONCE:
                    yield out()
                    counts.clear()
        yield out()

    found = docs.select(text_col).mapInArrow(common, "part string, n bigint").where("length(part) <= 64")
    top = found.groupBy("part").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "part").limit(size)
    return [r.part for r in top.select("part").toLocalIterator()]


def token_counts(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", head_size: int = HEAD_SIZE
) -> DataFrame:
    """``<id_col>, n_bytes, n_tokens`` for every row: UTF-8 bytes and pieces of the whole text.

    Counts are those of the SentencePiece model at ``model_path``, without begin or end
    marks; a NULL text counts as empty. Rows that repeat, or share an id, each get their own
    result row; columns other than the two named ones are not read.

    The ``head_size`` commonest pre-tokens (64 characters at most each) are counted first and go to
    every task. A document's other pre-tokens are sent, with their frequencies, to the task that
    owns the pre-token, which counts its pieces once and returns frequency times pieces.
    """
    spark = docs.sparkSession
    head_parts = _common_pretokens(docs, text_col, head_size)
    head = spark.sparkContext.broadcast(dict(zip(head_parts, count_pieces(head_parts, model_path))))
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = head.value, itertools.count(TaskContext.get().partitionId() << 40)
        names = ["row", "id", "n_bytes", "part", "n"]
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                rows, owners, sizes, sums, parts, ns = [], [], [], [], [], []
                for text in some.column(1):
                    text, key, total = text.as_py() or "", next(row), 0
                    for part, n in Counter(pretokens(text)).items():
                        pieces = known.get(part)
                        if pieces is None:
                            owners.append(key)
                            parts.append(part)
                            ns.append(n)
                        else:
                            total += n * pieces
                    rows.append(key)
                    sizes.append(len(text.encode()))
                    sums.append(total)
                whole = [pa.array(rows, pa.int64()), some.column(0), pa.array(sizes, pa.int64()), pa.nulls(len(rows), pa.string()), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(whole, names=names)
                rest = [pa.array(owners, pa.int64()), pa.nulls(len(owners), some.column(0).type), pa.nulls(len(owners), pa.int64()), pa.array(parts, pa.string()), pa.array(ns, pa.int64())]
                yield pa.RecordBatch.from_arrays(rest, names=names)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[str | None, int] = {None: 1}  # of the last pre-token so far: its rows can go on in the next batch
        for batch in batches:
            runs = batch.column(3).dictionary_encode()
            parts = runs.dictionary.to_pylist()
            new = [p for p in parts if p not in pieces]
            pieces |= dict(zip(new, count_pieces(new, model_path)))
            each = pa.array([pieces[p] for p in parts], pa.int64()).take(runs.indices)
            n = pc.multiply(batch.column(4), pc.fill_null(each, 1))
            pieces = {p: pieces[p] for p in [None, *parts[-1:]]} if parts else pieces
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], n], names=["row", "id", "n_bytes", "n"])

    # One pass makes both kinds of rows: a document's own, with the sum over the head table, and
    # one for each of its other pre-tokens. The former spread by row, the latter go to the pre-token's task.
    columns = f"row bigint, id {id_type}, n_bytes bigint"
    split = docs.select(id_col, text_col).mapInArrow(frequencies, f"{columns}, part string, n bigint")
    owned = split.repartition(F.xxhash64("part", F.when(F.col("part").isNull(), F.col("row"))))
    counted = owned.sortWithinPartitions("part").mapInArrow(weighed, f"{columns}, n bigint")
    return counted.groupBy("row").agg(
        F.max("id").alias(id_col), F.max("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens")
    ).drop("row")
