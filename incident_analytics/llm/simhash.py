"""SimHash near-duplicates: 64-bit fingerprints, compared exactly in tiles with XOR and bit counts.

Fingerprints within the radius agree on every bit of some ``blocks - radius`` of the
``blocks`` that the 64 bits are cut into, so only fingerprints that share such a key are put
into one tile. Inside a tile rows are in order of their bit count; a pair whose bit counts
differ by more than the radius is never compared. A key held by many fingerprints is
cut into several tiles, and each pair of these is compared by a task of its own.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_analytics.llm.storage import saved
from incident_analytics.operators.components import connected_components

SEED = 42
#: Fingerprints in one tile at most; two tiles meet in one cell.
TILE = 4096
#: Links gathered in a task before they are reduced to one per fingerprint.
LINK_BUFFER = 1 << 20


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 when it has no words.

    A-Z are lower-cased, words end at ASCII white space, shingles are joined by one space
    and count as often as they occur. A text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    h = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(h), 1 << 16):
        ones += np.unpackbits(h[k : k + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(h), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``<id_col>, fp`` for every row; a NULL text has no words."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], names=[id_col, "fp"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(of, f"`{id_col}` {kind}, fp bigint")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def block_masks(radius: int, blocks: int) -> list[int]:
    """Bit masks such that any two 64-bit values within ``radius`` agree on one of them."""
    cuts = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in itertools.pairwise(cuts)]
    return [sum(chosen) for chosen in itertools.combinations(parts, blocks - radius)]


def reduce_links(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``labels`` after joining the groups of ``i`` and ``j``: each row's smallest row so far."""
    while len(i):
        a, b = labels[i], labels[j]
        low = np.minimum(a, b)
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        while True:
            jumped = labels[labels]
            if np.array_equal(jumped, labels):
                break
            labels = jumped
        open_ = labels[i] != labels[j]
        i, j = i[open_], j[open_]
    return labels


def compare_tiles(cell: np.ndarray, side: np.ndarray, fp: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of one cell, one for each that has a linked one before it.

    Rows come in order of cell, then bit count. ``side`` is 0 where all rows of a cell meet;
    otherwise rows of side 1 meet rows of side 2 only.
    """
    bits = np.bitwise_count(fp).astype(np.int16)
    labels, live, d, held, n_held = np.arange(len(fp)), np.arange(len(fp)), 0, [], 0
    while len(live):
        d += 1
        live = live[live + d < len(fp)]
        other = live + d
        near = (cell[live] == cell[other]) & (bits[other] - bits[live] <= radius)
        live, other = live[near], other[near]
        meet = (np.bitwise_count(fp[live] ^ fp[other]) <= radius) & ((side[live] == 0) | (side[live] != side[other]))
        if meet.any():
            held.append((live[meet], other[meet]))
            n_held += int(meet.sum())
        if n_held > LINK_BUFFER:
            labels = reduce_links(labels, *map(np.concatenate, zip(*held)))
            held, n_held = [], 0
    if held:
        labels = reduce_links(labels, *map(np.concatenate, zip(*held)))
    linked = np.flatnonzero(labels != np.arange(len(fp)))
    return fp[labels[linked]], fp[linked]


def fingerprint_links(distinct: DataFrame, radius: int = 3, blocks: int | None = None) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (``fp``, distinct) within ``radius`` bits.

    Not every pair is listed: within a cell each fingerprint gets one link to its group.
    ``blocks`` sets the length of the keys; by default they lengthen as the table grows,
    so a key is shared by few. It changes the work and not the groups.
    """
    if blocks is None:
        n = distinct.count()
        blocks = radius + 1 + (n > 5_000_000) + (n > 1_000_000_000)
    masks = block_masks(radius, blocks)
    keyed = distinct.select(
        "fp", F.explode(F.array(*[
            F.struct(F.lit(k).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key")) for k, m in enumerate(masks)
        ])).alias("k"),
    ).select("fp", "k.*")
    crowded = keyed.groupBy("mask", "key").count().where(F.col("count") > TILE).select(
        "mask", "key", F.ceil(F.col("count") / TILE).cast("int").alias("tiles")
    )
    tiles, own, other = F.coalesce("tiles", F.lit(1)), F.col("own"), F.col("other")
    cells = (
        keyed.join(crowded, ["mask", "key"], "left")
        .withColumn("own", F.pmod(F.xxhash64("fp"), tiles).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .select(
            F.xxhash64("mask", "key", F.least(own, other), F.greatest(own, other)).alias("cell"),
            F.when(own == other, 0).when(own < other, 1).otherwise(2).cast("int").alias("side"),
            "fp", F.bit_count("fp").alias("bits"),
        )
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None

        def out(cell, side, fp):
            a, b = compare_tiles(cell, side, fp, radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            rows = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]
            rows[2] = rows[2].view(np.uint64)
            if rest is not None:
                rows = [np.concatenate(x) for x in zip(rest, rows)]
            last = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
            yield out(*(x[:last] for x in rows))
            rest = [x[last:].copy() for x in rows]
        if rest is not None:
            yield out(*rest)

    return (
        cells.repartition("cell").sortWithinPartitions("cell", "bits")
        .select("cell", "side", "fp").mapInArrow(links, "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """``<id_col>, fp, component_id`` per row: rows linked by fingerprints within ``radius`` bits.

    ``component_id`` is the smallest id that a chain of links reaches, itself included; ids must
    be integers. Rows of one id may fall into different components. A NULL id is grouped like any other and
    never names a component, so a component of such rows only has a NULL one. Other columns are not read.
    """
    fps = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    firsts = fps.groupBy("fp").agg(F.min(id_col).alias("first"))
    groups = connected_components(saved(fingerprint_links(firsts.select("fp"), radius), "fingerprint-links"))
    named = firsts.join(groups, firsts.fp == groups.node, "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    ids = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return fps.join(named.join(ids, "component").select("fp", "component_id"), "fp").select(id_col, "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row of each near-duplicate group: that of the smallest id, all columns unchanged.

    Of several rows with that id one stays. Rows whose id is NULL stay: nothing tells them apart.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, radius)
    firsts = found.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    named = docs.join(firsts, id_col, "left_semi").dropDuplicates([id_col])
    return named.unionByName(docs.where(F.col(id_col).isNull()))
