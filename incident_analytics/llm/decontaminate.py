"""Benchmark passages in a corpus, found by spaced seeds so that replaced words do not hide them.

A seed is the hash of the words at the marked places of a mask. Words are compared in lower case
without common punctuation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks every third of ten words. In any window of 13 words of which two are replaced, one of
#: its placements misses both.
MASK = (0, 3, 6, 9)
WINDOW = 13
MAX_REPLACED = 2
#: Benchmark words that are searched for in one pass over the corpus.
WORDS_AT_ONCE = 2_000_000

PUNCTUATION = b".,;:!?\"()"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(None, PUNCTUATION).split()


def seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The seed that starts at each word; 0 where a marked word has number 0, which stands for any other."""
    n = max(len(words) - mask[-1], 0)
    found, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for place in mask:
        part = words[place : place + n]
        found = (found + part) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
        known &= part != 0
    return np.where(known, found, np.uint64(0))


class Passages:
    """Benchmark items, indexed by their seeds."""

    def __init__(self, items: list[tuple[object, str | None]]):
        self.numbers: dict[bytes, int] = {}
        self.ids, self.words = [], []
        for item, text in items:
            words = normal_words(text)
            if words:
                self.ids.append(item)
                self.words.append(np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.uint64))
        # An item with fewer words than the mask spans is looked for as a whole.
        by_mask: dict[tuple[int, ...], list[tuple[int, int, int]]] = {}
        for k, words in enumerate(self.words):
            mask = MASK if len(words) > MASK[-1] else tuple(range(len(words)))
            by_mask.setdefault(mask, []).extend((int(s), k, at) for at, s in enumerate(seeds(words, mask)))
        self.tables = {m: [np.array(x, t) for x, t in zip(zip(*sorted(rows)), (np.uint64, np.int64, np.int64))] for m, rows in by_mask.items()}

    def matches(self, text: str | None) -> Iterator[tuple[object, int, int, int]]:
        """``(item, first word, words, equal words)`` for each item that the text holds a passage of: its longest."""
        words = normal_words(text)
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))
        lines: set[tuple[int, int]] = set()
        for mask, (keys, items, places) in self.tables.items():
            own = seeds(numbers, mask)
            at = np.flatnonzero(own)
            low, high = np.searchsorted(keys, own[at]), np.searchsorted(keys, own[at], "right")
            for i in np.flatnonzero(high > low):
                lines.update(zip(items[low[i] : high[i]].tolist(), (at[i] - places[low[i] : high[i]]).tolist()))
        best: dict[int, tuple[int, int, int]] = {}
        for k, shift in lines:
            if (span := self._overlap(numbers, self.words[k], shift)) and span[1] > best.get(k, (0, 0, 0))[1]:
                best[k] = span
        for k, span in sorted(best.items()):
            yield self.ids[k], *span

    @staticmethod
    def _overlap(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
        """Where the item, laid over the text from word ``shift`` on, agrees in a window but for a few words."""
        a, b = max(shift, 0), min(shift + len(item), len(text))
        window = min(WINDOW, len(item))
        if b - a < window:
            return None
        equal = text[a:b] == item[a - shift : b - shift]
        sums = np.concatenate([[0], np.cumsum(equal)])
        good = np.flatnonzero(sums[window:] - sums[:-window] >= window - (MAX_REPLACED if window == WINDOW else 0))
        if not len(good):
            return None
        first, last = int(good[0]), int(good[-1]) + window
        return a + first, last - first, int(sums[last] - sums[first])


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size, each searched for in a pass of its own."""
    items, size = [], 0
    for row in benchmark.select(item_col, text_col).toLocalIterator():
        items.append((row[0], row[1]))
        size += len((row[1] or "").split())
        if size >= WORDS_AT_ONCE:
            yield Passages(items)
            items, size = [], 0
    yield Passages(items)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """``<id_col>, <item_col>, first_word, n_words, n_equal``: one row for each benchmark item in each document that holds it.

    A document holds an item if 13 words in a row agree with it in all but two at most; an
    item of fewer words must be there entirely and unchanged. Items without words match nothing,
    NULL texts hold nothing. Repeated rows on either side repeat in the result.
    """
    spark = docs.sparkSession
    id_type, item_type = docs.select(id_col).schema[0].dataType, benchmark.select(item_col).schema[0].dataType
    schema = f"`{id_col}` {id_type.simpleString()}, `{item_col}` {item_type.simpleString()}, first_word bigint, n_words bigint, n_equal bigint"

    def searched(block: Passages) -> Callable:
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(row, *m) for row, text in enumerate(batch.column(1)) for m in shared.value.matches(text.as_py())]
                rows, items, *spans = zip(*found) if found else [()] * 5
                items = pa.array(items).cast(to_arrow[item_col]) if items else pa.array([], to_arrow[item_col])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), items, *(pa.array(s, pa.int64()) for s in spans)],
                    names=[id_col, item_col, "first_word", "n_words", "n_equal"],
                )

        return search

    to_arrow = {item_col: benchmark.select(item_col).limit(0).toArrow().schema.field(0).type}
    out = None
    for block in _blocks(benchmark, item_col, item_text_col):
        part = docs.select(id_col, text_col).mapInArrow(searched(block), schema)
        out = part if out is None else out.unionByName(part)
    return out


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns unchanged."""
    at = docs.columns.index(text_col)

    def without(shared) -> Callable:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([next(shared.value.matches(t.as_py()), None) is None for t in batch.column(at)], pa.bool_()))

        return clean

    for block in _blocks(benchmark, item_col, item_text_col):
        docs = docs.mapInArrow(without(docs.sparkSession.sparkContext.broadcast(block)), docs.schema)
    return docs
