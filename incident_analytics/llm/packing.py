"""Packing tokenised documents into training sequences of a fixed length by best fit.

Pieces of one length are interchangeable, and so are gaps of one size. So the best-fit rounds
match whole runs: from the longest length down, a run of pieces takes the smallest gaps that hold
it, and what finds none opens new sequences. There are at most as many runs as lengths,
however large the corpus is. A piece's rank among those of its length, counted by Spark, then says
which gap of which run is its own, so no two pieces claim the same one.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from incident_analytics.llm.encoders import encoder
from incident_analytics.llm.storage import saved

#: Pieces of one length that one task ranks.
RANKED_AT_ONCE = 50_000


def token_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``<id_col>, piece, start, length, ids``: every text's tokens and ``end_id``, cut to ``max_tokens``.

    A text of more tokens gives pieces of ``max_tokens``, of which the first may be shorter. ``ids`` holds
    little-endian unsigned 32-bit integers. A NULL text counts as empty. Every row is cut by itself.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, text in enumerate(some.column(1)):
                    whole = encode(text.as_py() or "") + end
                    n = len(whole) // 4
                    cuts = [0, *range(n % max_tokens or max_tokens, n + 1, max_tokens)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(a)
                        lengths.append(b - a)
                        ids.append(whole[4 * a : 4 * b])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    names=[id_col, "piece", "start", "length", "ids"],
                )

    return docs.select(id_col, text_col).mapInArrow(cut, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids binary")


def match_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit for ``counts[length]`` pieces of each length, longest first.

    Gives runs ``(length, rank, pieces, each, sequence, offset)``: the pieces of this length from this
    rank on go to the sequences from ``sequence`` on, ``each`` to every one, starting at ``offset``.
    """
    sizes: list[int] = []  # of the gaps there are, ascending
    gaps: dict[int, list[tuple[int, int]]] = {}  # by size: (first sequence, sequences)
    runs, opened = [], 0

    def leave(size: int, first: int, n: int) -> None:
        if size and n:
            if size not in gaps:
                bisect.insort(sizes, size)
                gaps[size] = []
            gaps[size].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect.bisect_left(sizes, length)
            if k == len(sizes):
                each = capacity // length
                for n, fill in ((left // each, each), (1, left % each)):
                    if n and fill:
                        runs.append((length, rank, n * fill, fill, opened, 0))
                        leave(capacity - fill * length, opened, n)
                        rank, opened = rank + n * fill, opened + n
                left = 0
                continue
            size = sizes[k]
            first, n = gaps[size].pop()
            taken = min(n, left)
            runs.append((length, rank, taken, 1, first, capacity - size))
            if taken < n:
                gaps[size].append((first + taken, n - taken))
            elif not gaps[size]:
                del gaps[size], sizes[k]
            leave(size - length, first, taken)
            rank, left = rank + taken, left - taken
    return runs


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: which sequence holds a piece, and from which token on.

    Sequences hold at most ``capacity`` tokens, without gaps from offset 0. ``pieces`` needs
    a ``length`` column from 1 to ``capacity`` (others raise an error) and columns ``order`` that
    tell its rows apart; rows that do not differ in them are interchangeable. Other columns pass through.
    """
    pieces = saved(pieces, "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row for each length
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    spark = pieces.sparkSession
    runs = match_runs(counts, capacity)
    names = "run_length long, run_rank long, run_pieces long, each long, first_sequence long, first_offset long"
    parts = -(-max(counts.values(), default=1) // RANKED_AT_ONCE)
    dealt = pieces.withColumn("__part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = (
        dealt.groupBy("length", "__part").count()
        .withColumn("__before", F.sum("count").over(Window.partitionBy("length").orderBy("__part")) - F.col("count"))
        .drop("count")
    )
    ranked = (
        dealt.withColumn("__rank", F.row_number().over(Window.partitionBy("length", "__part").orderBy(*order)) - 1)
        .join(before, ["length", "__part"])
        .withColumn("__rank", F.col("__rank") + F.col("__before"))
    )
    nth = F.col("__rank") - F.col("run_rank")
    # The runs are bounded by the capacity, whatever the number of pieces.
    return (
        ranked.join(
            F.broadcast(spark.createDataFrame(runs, names)),
            (F.col("length") == F.col("run_length")) & (nth >= 0) & (nth < F.col("run_pieces")),
        )
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(nth / F.col("each")))
        .withColumn("offset", F.col("first_offset") + F.col("length") * F.pmod(nth, F.col("each")))
        .select(*pieces.columns, "sequence_id", "offset")
    )
