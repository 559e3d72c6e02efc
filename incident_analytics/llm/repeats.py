"""Removing long byte strings that an earlier document already holds, in the manner of prefix-free parsing.

A rolling hash cuts every document into phrases at places that depend on the text alone, so repeated text
gives equal phrases wherever it stands. Neighbouring phrases overlap so far that every string of
``length`` bytes lies inside one phrase. The corpus thus becomes a dictionary of distinct phrases
and a parse, which says what documents hold each.

* Round 1 brings equal phrases together. All holders but the first lose the whole phrase.
* Only where different phrases share a trigger can they share strings in part. For each of those, held once
  in the dictionary, round 2 sorts the suffixes by their first ``length`` bytes (as hashes) and
  combines equal ones with the parse: all but the first document lose the string.

Work is dealt by Spark: documents to chunks by a hash of the row, phrases and suffixes to buckets
by their own hashes. A chunk sends each distinct item once, however often its documents repeat it, and gets
a verdict back. Equality is that of 64-bit hashes within a trigger or bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a chunk, which one task holds at a time, and in the documents that fill a bucket.
CHUNK_BYTES, BUCKET_BYTES = 8 << 20, 16 << 20
#: Phrases of one trigger that a chunk sends; with two, all others of that trigger go to round 2.
SAME_TRIGGER = 2
SLICE = 1 << 18
UNIQUE, LATER, OPEN = 0, 1, 2

_random = np.random.default_rng(20240229)
_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_MARGIN = 4096


def _powers(base: int) -> np.ndarray:
    factors = np.full(SLICE + _MARGIN, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))



def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class Chunk:
    """Documents in order of id, their bytes in one array, and the phrases they parse into."""

    def __init__(self, ids: np.ndarray, texts: list[bytes], length: int):
        self.ids, self.length = ids, length
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.room = (np.repeat(self.ends, self.sizes) - np.arange(len(self.data))).astype(np.int64)
        # The trigger of a string is the least hash among the short strings in it.
        self.reach = 1 << int(np.log2(max(length * 0.66, 1)))
        found = [self._phrases(at) for at in range(0, len(self.data), SLICE)]
        columns = zip(*found) if found else [[np.empty(0, t)] for t in (np.int64, np.int64, np.uint64, np.uint64)]
        self.first, self.last, self.trigger, self.phrase = map(np.concatenate, columns)

    def _sums(self, at: int) -> np.ndarray:
        part = self.data[at : at + SLICE + self.length - 1]
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[part] * _UP[: len(part)], dtype=np.uint64)])

    def _phrases(self, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and last string (by where it starts), trigger and hash of the phrases of one slice."""
        sums, short = self._sums(at), self.length - self.reach + 1
        n = len(sums) - self.length
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
        least = _mixed((sums[short:] - sums[:-short]) * _DOWN[: len(sums) - short])
        step = 1
        while step < self.reach:
            least, step = np.minimum(least[:-step], least[step:]), 2 * step
        inside = self.room[at : at + n] >= self.length
        same = (least[1:] == least[:-1]) & inside[1:] & inside[:-1]
        first = np.flatnonzero(inside & ~np.concatenate([[False], same]))
        last = np.flatnonzero(inside & ~np.concatenate([same, [False]]))
        phrase = _mixed((sums[last + self.length] - sums[first]) * _DOWN[first] + (last - first).astype(np.uint64))
        return first + at, last + at, least[first], phrase

    def strings(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the strings of these phrases start, and their hashes."""
        sizes = (self.last - self.first + 1)[phrases]
        starts = np.repeat(self.first[phrases] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        hashes = np.empty(len(starts), np.uint64)
        cuts = np.searchsorted(starts, np.arange(0, len(self.data) + SLICE, SLICE))
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                sums, own = self._sums(k * SLICE), starts[a:b] - k * SLICE
                hashes[a:b] = _mixed((sums[own + self.length] - sums[own]) * _DOWN[own])
        return starts, hashes

    def doc(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, starts, "right")


class Question:
    """Distinct items of a chunk, each with its first document, dealt to buckets; answers come back in the same order."""

    def __init__(self, chunk: Chunk, starts: np.ndarray, key: np.ndarray, item: np.ndarray, buckets: int, same_key: int = 0):
        docs = chunk.doc(starts)
        _, self.at, self.inverse = np.unique(_mixed(key) + item, return_index=True, return_inverse=True)
        self.first_id, self.own_id, self.ids = chunk.ids[docs[self.at]], chunk.ids[docs], chunk.ids
        bucket = (key[self.at] % np.uint64(buckets)).astype(np.int64)
        self.order = np.lexsort((key[self.at], bucket))
        if same_key:
            keys = key[self.at][self.order]
            new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
            nth = np.arange(len(keys)) - np.repeat(new, np.diff(np.append(new, len(keys))))
            crowded = np.repeat(np.diff(np.append(new, len(keys))) > 64, np.diff(np.append(new, len(keys))))
            self.order = self.order[(nth < same_key) | ~crowded]
        self.cuts = np.searchsorted(bucket[self.order], np.arange(buckets + 1))
        self.key, self.item, self.doc = key, item, docs

    def parts(self) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
        """Bucket, keys, items, their documents (by place in the next column) and the steps between those documents' ids.

        Where an item is its own key, keys are left out.
        """
        for bucket, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])):
            if b > a:
                at = self.at[self.order[a:b]]
                docs, places = np.unique(self.doc[at], return_inverse=True)
                keys = b"" if self.key is self.item else (self.key[at] >> np.uint64(32)).astype("<u4").tobytes()
                places = places.astype("<u2" if len(docs) <= 1 << 16 else "<u4")
                yield bucket, keys, self.item[at].astype("<u8").tobytes(), places.tobytes(), np.diff(self.ids[docs], prepend=0).astype("<i8").tobytes()

    def answers(self, by_bucket: dict[int, bytes], unasked: int) -> np.ndarray:
        """The verdict on every item of the chunk, repeated ones included."""
        verdict = np.full(len(self.at), unasked, np.uint8)
        for bucket, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])):
            if b > a:
                verdict[self.order[a:b]] = np.frombuffer(by_bucket[bucket], np.uint8)
        return np.where(self.own_id > self.first_id[self.inverse], np.uint8(LATER), verdict[self.inverse])


def judge(keys: np.ndarray, items: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row: LATER if its item is also in a document of smaller id, OPEN if it is not but its key has other items."""
    order = np.lexsort((ids, items, keys))
    k, i, d = keys[order], items[order], ids[order]
    new_key = np.concatenate([[True], k[1:] != k[:-1]])[: len(k)]
    new_item = new_key | np.concatenate([[True], i[1:] != i[:-1]])[: len(k)]
    first = d[np.flatnonzero(new_item)][np.cumsum(new_item) - 1]
    kinds = np.bincount(np.cumsum(new_key) - 1, weights=new_item)[np.cumsum(new_key) - 1] if len(k) else k
    out = np.empty(len(k), np.uint8)
    out[order] = np.where(d > first, LATER, np.where(kinds > 1, OPEN, UNIQUE))
    return out


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, n_bytes, removed, kept`` for every row: the text without what earlier documents hold.

    Removed is each UTF-8 byte covered by a string of ``length`` bytes (8 to 4,000) that also starts in a row of smaller
    id; strings never cross documents and are judged on the input. ``removed`` lists the maximal
    removed runs as ``(start, length)``, ``kept`` holds the remaining bytes. Ids must be integers; rows of one id do not count against
    each other, NULL ids count as larger than all others. A NULL text is empty. Other columns are not read.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunks, buckets = max(-(-total // CHUNK_BYTES), 12), max(-(-total // BUCKET_BYTES), 12)
    dealt = docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(chunks)).cast("int").alias("chunk"),
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"),
    ).groupBy("chunk")
    question, answer = "bucket int, chunk int, keys binary, items binary, docs binary, steps binary", "chunk int, stage int, bucket int, verdicts binary"
    last_id = np.iinfo(np.int64).max

    def chunk_of(table: pa.Table) -> Chunk:
        texts = [t or b"" for t in table.column("text").to_pylist()]
        ids = table.column("id").fill_null(last_id).to_numpy()
        order = sorted(range(len(texts)), key=lambda k: (ids[k], texts[k]))
        return Chunk(ids[order], [texts[k] for k in order], length)

    def about_phrases(chunk: Chunk) -> Question:
        return Question(chunk, chunk.first, chunk.trigger, chunk.phrase, buckets, SAME_TRIGGER)

    def about_strings(chunk: Chunk, verdicts: np.ndarray) -> Question:
        starts, hashes = chunk.strings(np.flatnonzero(verdicts == OPEN))
        return Question(chunk, starts, hashes, hashes, buckets)

    def sent(chunk_no: int, asked: Question) -> pa.Table:
        rows = [(b, chunk_no, *rest) for b, *rest in asked.parts()]
        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
        columns = zip(*rows) if rows else [[]] * 6
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["bucket", "chunk", "keys", "items", "docs", "steps"])

    def received(table: pa.Table, stage: int) -> dict[int, bytes]:
        return {b: v for s, b, v in zip(*(table.column(c).to_pylist() for c in ("stage", "bucket", "verdicts"))) if s == stage}

    def ask_phrases(table: pa.Table) -> pa.Table:
        return sent(table.column("chunk")[0].as_py(), about_phrases(chunk_of(table)))

    def ask_strings(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return sent(0, about_phrases(Chunk(np.empty(0, np.int64), [], length)))
        chunk = chunk_of(table)
        verdicts = about_phrases(chunk).answers(received(answers, 1), OPEN)
        return sent(table.column("chunk")[0].as_py(), about_strings(chunk, verdicts))

    def judged(stage: int) -> Callable[[pa.Table], pa.Table]:
        def judge_bucket(table: pa.Table) -> pa.Table:
            rows = list(zip(*(table.column(c).to_pylist() for c in ("keys", "items", "docs", "steps"))))
            items = [np.frombuffer(r[1], "<u8") for r in rows]
            ends = np.cumsum([len(i) for i in items])
            ids = np.concatenate([
                np.cumsum(np.frombuffer(r[3], "<i8"))[np.frombuffer(r[2], f"<u{len(r[2]) // len(i)}")] for r, i in zip(rows, items)
            ])
            keys = np.concatenate([np.frombuffer(r[0], "<u4") if r[0] else (i >> np.uint64(32)).astype("<u4") for r, i in zip(rows, items)])
            items = np.concatenate(items)
            verdicts = judge(keys, items, ids)
            if stage == 2:
                verdicts[verdicts == OPEN] = UNIQUE
            out = [v.tobytes() for v in np.split(verdicts, ends[:-1])]
            n = table.num_rows
            return pa.table([table.column("chunk"), pa.array([stage] * n, pa.int32()), table.column("bucket"), pa.array(out, pa.binary())], names=["chunk", "stage", "bucket", "verdicts"])

        return judge_bucket

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])), pa.binary()]
        rows = []
        if table.num_rows:
            chunk = chunk_of(table)
            verdicts = about_phrases(chunk).answers(received(answers, 1), OPEN)
            strings = about_strings(chunk, verdicts)
            starts = chunk.strings(np.flatnonzero(verdicts == OPEN))[0][strings.answers(received(answers, 2), UNIQUE) == LATER]
            whole = verdicts == LATER
            change = np.zeros(len(chunk.data) + 1, np.int32)
            for first, end in ((chunk.first[whole], chunk.last[whole] + length), (starts, starts + length)):
                np.add.at(change, first, 1)
                np.add.at(change, end, -1)
            gone = np.cumsum(change[:-1]) > 0
            for doc_id, end, size in zip(chunk.ids.tolist(), chunk.ends.tolist(), chunk.sizes.tolist()):
                own = gone[end - size : end]
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2)
                spans = [{"start": a, "length": b - a} for a, b in edges.tolist()]
                rows.append((None if doc_id == last_id else doc_id, size, spans, chunk.data[end - size : end][~own].tobytes()))
        columns = zip(*rows) if rows else [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=[id_col, "n_bytes", "removed", "kept"])

    phrases = dealt.applyInArrow(ask_phrases, question).groupBy("bucket").applyInArrow(judged(1), answer)
    strings = dealt.cogroup(phrases.groupBy("chunk")).applyInArrow(ask_strings, question).groupBy("bucket").applyInArrow(judged(2), answer)
    return dealt.cogroup(phrases.unionByName(strings).groupBy("chunk")).applyInArrow(
        cut, f"`{id_col}` bigint, n_bytes bigint, removed array<struct<start:bigint,length:bigint>>, kept binary"
    )
