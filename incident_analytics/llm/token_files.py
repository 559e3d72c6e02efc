"""Token ids of a corpus on disk, compressed by Re-Pair and readable at any place.

The file format is a Parquet dataset with one row per block of whole documents in ascending
order of id:

* ``shard, block``: their order gives the order of the tokens;
* ``doc_ids, lengths``: the block's documents and their numbers of tokens;
* ``base``: symbols from this number on are rules, symbols below it are token ids;
* ``rules``: for each rule its left and right symbol, ``spans``: the tokens it stands for;
* ``symbols``: the compressed tokens. Rules, spans and symbols are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from incident_analytics.llm.encoders import encoder

#: A block ends with the document that reaches this many tokens.
BLOCK_TOKENS = 1 << 20
#: A pair must occur this often in a block to become a rule.
MIN_PAIRS = 6
#: Pairs are hashed to numbers of this many bits by an odd factor.
HASH_BITS, HASH_FACTOR = 20, np.uint64(0x9E3779B97F4A7C15)
#: Rounds of replacing end when one shortens the block by less than this share.
LEAST_GAIN = 0.01


def counted(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs in ascending order, which of them each pair is, and how often each occurs.

    A pair and its place are sorted as one number where they fit in 64 bits: plain numbers sort several times faster than places.
    """
    left, right = pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)
    low, places = int(right.max(initial=0)).bit_length(), len(pairs).bit_length()
    if int(left.max(initial=0)).bit_length() + low + places > 64:
        return np.unique(pairs, return_inverse=True, return_counts=True)
    both = np.sort((left << np.uint64(low) | right) << np.uint64(places) | np.arange(len(pairs), dtype=np.uint64))
    at, values = (both & np.uint64((1 << places) - 1)).astype(np.int64), both >> np.uint64(places)
    new = np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    firsts, kind = np.flatnonzero(new), np.empty(len(pairs), np.int64)
    kind[at] = np.cumsum(new) - 1
    return pairs[at[firsts]], kind, np.diff(firsts, append=len(pairs))


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """``(symbols, rules, spans, base)`` for token ids, by repeated replacing of frequent pairs.

    A round counts all neighbouring pairs and replaces the frequent ones together. Where two
    overlap the more frequent wins, of equal ones the earlier.
    """
    symbols, base = ids.astype(np.uint64), int(ids.max(initial=0)) + 1
    rules, spans = [np.empty((0, 2), np.uint32)], np.empty(0, np.uint32)
    while len(symbols) > 1:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        # A pair can't be frequent if all pairs with its hash together are not; only the others are sorted.
        hashed = (pairs * HASH_FACTOR >> np.uint64(64 - HASH_BITS)).view(np.int64)
        maybe = np.flatnonzero((np.bincount(hashed, minlength=1 << HASH_BITS) >= MIN_PAIRS)[hashed])
        kinds, kind, counts = counted(pairs[maybe])
        weight, inverse = np.zeros(len(pairs), np.int32), np.zeros(len(pairs), np.int32)
        weight[maybe], inverse[maybe] = counts[kind], kind
        weight[weight < MIN_PAIRS] = 0
        padded = np.pad(weight, 1)
        chosen = (weight > padded[:-2]) & (weight >= padded[2:])
        at = np.flatnonzero(chosen)
        used = np.flatnonzero(np.bincount(inverse[at], minlength=1) >= MIN_PAIRS)
        if not len(used):
            break
        number = np.full(len(kinds), -1, np.int64)
        number[used] = np.arange(len(used)) + base + len(spans)
        at = at[number[inverse[at]] >= 0]
        pair = np.stack([kinds[used] >> np.uint64(32), kinds[used] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        size = np.concatenate([np.ones(base, np.uint32), spans])
        rules.append(pair)
        spans = np.concatenate([spans, size[pair].sum(1, dtype=np.uint32)])
        before, left = len(symbols), np.ones(len(symbols), bool)
        symbols[at] = number[inverse[at]].astype(np.uint64)
        left[at + 1] = False
        symbols = symbols[left]
        if before - len(symbols) < LEAST_GAIN * before:
            break
    return symbols.astype(np.uint32), np.concatenate(rules), spans, base


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The token ids that ``symbols`` stand for."""
    while True:
        is_rule = symbols >= base
        if not is_rule.any():
            return symbols
        ends = np.cumsum(1 + is_rule)
        out = np.empty(int(ends[-1]), np.uint32)
        out[ends[~is_rule] - 1] = symbols[~is_rule]
        pairs, ends = rules[symbols[is_rule] - base], ends[is_rule]
        out[ends - 2], out[ends - 1] = pairs[:, 0], pairs[:, 1]
        symbols = out


def tokens_at(symbols: np.ndarray, rules: np.ndarray, spans: np.ndarray, base: int, start: int, n: int) -> np.ndarray:
    """``n`` tokens of a block from place ``start`` on, expanding only the symbols that cover them."""
    size = np.where(symbols >= base, spans[np.maximum(symbols.astype(np.int64) - base, 0)] if len(spans) else 1, 1)
    ends = np.cumsum(size, dtype=np.int64)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, start + n)
    skipped = start - (int(ends[first - 1]) if first else 0)
    return expand(symbols[first : last + 1], rules, base)[skipped : skipped + n]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", block_tokens: int = BLOCK_TOKENS
) -> str:
    """Write every text's token ids, each followed by ``end_id``, to a new folder at ``path``.

    Documents follow one another by id, those of one id by a hash of the text; NULL ids come first.
    A NULL text counts as empty. ``path`` must not exist. Returns ``path``.
    """
    end = np.array([end_id], "<u4").tobytes()
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, shard = encoder(tokenizer_path).encode_all, TaskContext.get().partitionId()
        ids, parts, size, block = [], [], 0, 0

        def out():
            symbols, rules, spans, base = compress(np.frombuffer(b"".join(parts), "<u4"))
            one = [[shard], [block], [ids], [[len(p) // 4 for p in parts]], [size], [base], [rules.tobytes()], [spans.tobytes()], [symbols.tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(one, kinds)], names=names)

        for batch in batches:
            names = ["shard", "block", "doc_ids", "lengths", "n_tokens", "base", "rules", "spans", "symbols"]
            kinds = [pa.int32(), pa.int32(), pa.list_(batch.schema.field(0).type), pa.list_(pa.int64()), pa.int64(), pa.int64(), *[pa.binary()] * 3]
            for doc, tokens in zip(batch.column(0), encode_all(text.as_py() or "" for text in batch.column(1))):
                ids.append(doc.as_py())
                parts.append(tokens + end)
                size += len(parts[-1]) // 4
                if size >= block_tokens:
                    yield out()
                    ids, parts, size, block = [], [], 0, block + 1
        if parts:
            yield out()

    schema = f"shard int, block int, doc_ids array<{id_type}>, lengths array<bigint>, n_tokens bigint, base bigint, rules binary, spans binary, symbols binary"
    order = [F.col(id_col), F.xxhash64(text_col)]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = docs.select(id_col, text_col).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    in_order.mapInArrow(blocks, schema).write.option("compression", "zstd").parquet(path)
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` for every document in the files at ``path``.

    ``start`` is the number of tokens of all documents before it, ``ids`` holds little-endian
    unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs, lengths, first, base, rules, symbols = (batch.column(k)[row] for k in range(6))
                lengths = np.array(lengths.as_py(), np.int64)
                ids = expand(np.frombuffer(symbols.as_py(), "<u4"), np.frombuffer(rules.as_py(), "<u4").reshape(-1, 2), base.as_py()).tobytes()
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(first.as_py() + ends - lengths), pa.array(lengths), pa.array([ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist())], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    # Where each block starts: sums over shards, of which there are as many as files, then within a shard.
    sizes = files.select("shard", "block", "n_tokens")
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before")
    )
    firsts = sizes.join(shards, "shard").select(
        "shard", "block", (F.col("before") + F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_tokens")).alias("first")
    )
    return files.join(firsts, ["shard", "block"]).select("doc_ids", "lengths", "first", "base", "rules", "symbols").mapInArrow(
        decode, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary"
    )


def crc32(ids: bytes) -> int:
    return zlib.crc32(ids)
