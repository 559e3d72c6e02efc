"""Language identification by error-correcting output codes.

Every language has a codeword of bits. For each bit one binary classifier, linear in the frequencies of
byte n-grams, tells whether a text belongs to the languages that have the bit set. A text gets the language
whose codeword is nearest to the predicted bits, where a bit counts more the surer its classifier is; so a
few wrong bits do no harm. Texts that lie about as near to a second codeword are flagged as ambiguous.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Byte n-grams by length; those of one length are hashed to this many numbers.
ORDERS, HASHED_BITS = (2, 3, 4), 15
#: Labelled rows per language that a model is learnt from, about.
SAMPLE = 4000
#: Up to so many languages, every way to divide them in two gives a bit.
ALL_DIVISIONS = 6
#: A text is ambiguous if its language's score is below this.
SURE = 0.6
#: Bytes scored at once.
SLICE = 1 << 17

#: Lower-case letters and bytes of longer characters stay, everything else becomes a space.
LETTER_OR_SPACE = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


@dataclasses.dataclass
class LanguageModel:
    """``weights`` holds one row per n-gram number, the last one for none; ``codewords`` one of -1 and 1 per language."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    middle: np.ndarray
    spread: np.ndarray


def codewords(n: int) -> np.ndarray:
    """``n`` codewords that differ in as many bits as can be had: all divisions of few languages, random ones of many."""
    if n <= ALL_DIVISIONS:
        numbers = np.arange(1, max(2 ** (n - 1), 2))
        return np.where(numbers[None, :] >> np.arange(n)[:, None] & 1, 1, -1).astype(np.float32)
    random, best, far = np.random.default_rng(n), None, -1
    bits = int(np.ceil(10 * np.log2(n)))
    for _ in range(50):
        code = np.where(random.random((n, bits)) < 0.5, -1, 1).astype(np.float32)
        near = (bits - code @ code.T) / 2 + np.eye(n) * bits
        if near.min() > far and (abs(code.sum(0)) < n).all():
            best, far = code, near.min()
    return best


def ngram_numbers(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """For each n-gram length the number of the n-gram at every byte, and where each text starts; NULL counts as empty.

    N-grams that would reach beyond their text get the number that stands for none.
    """
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    starts = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset : lower.offset + len(lower) + 1]
    data = lower.buffers()[2]
    symbols = LETTER_OR_SPACE[np.frombuffer(data, np.uint8)[starts[0] : starts[-1]]] if data else np.empty(0, np.uint8)
    starts = starts - starts[0]
    found, gram, none = [], symbols.astype(np.uint32), len(ORDERS) << HASHED_BITS
    for length in range(2, max(ORDERS) + 1):
        gram = gram.copy()
        gram[: len(gram) - length + 1] |= symbols[length - 1 :].astype(np.uint32) << np.uint32(8 * (length - 1))
        if length in ORDERS:
            number = (gram * np.uint32(2654435761) >> np.uint32(32 - HASHED_BITS)).astype(np.int32) + (ORDERS.index(length) << HASHED_BITS)
            for back in range(1, length):
                over = starts[1:] - back
                number[over[over >= starts[:-1]]] = none
            found.append(number)
    return found, starts


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> LanguageModel | None:
    """A model of the languages in ``lang_col``, from about ``sample`` whole texts of each; None if no row has a language.

    Rows are chosen by a hash of their id, so the same table gives the same model. NULL texts and texts without a
    letter teach nothing. What reaches the driver is one table of n-gram counts per language.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")
    sizes = labelled.groupBy("lang").agg((F.lit(sample) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    chosen = labelled.join(F.broadcast(sizes), "lang").where(draw < F.col("share")).select("lang", "text")
    size = len(ORDERS) << HASHED_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                some = batch.slice(start, 200)
                for lang in some.column(0).unique().to_pylist():
                    texts = some.column(1).filter(pc.equal(some.column(0), lang))
                    for numbers in ngram_numbers(texts)[0]:
                        counts[lang] = counts.get(lang, 0) + np.bincount(numbers, minlength=size + 1)[:size]
        for lang, n in counts.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "counts": [n.astype("<i8").tobytes()]})

    found = chosen.repartition("lang").mapInArrow(count, "lang string, counts binary").collect()
    tables = {r.lang: np.frombuffer(r.counts, "<i8").reshape(len(ORDERS), -1) for r in found if any(r.counts)}
    if not tables:
        return None
    languages = sorted(tables)
    smoothed = np.stack([tables[x] for x in languages]) + 0.5
    shares = smoothed / smoothed.sum(2, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((size + 1, code.shape[1]), np.float32)
    expected = np.zeros(code.shape)
    for bit in range(code.shape[1]):
        inside = code[:, bit] > 0
        if inside.all():  # a single language has nothing to be told from
            continue
        odds = np.log(shares[inside].mean(0)) - np.log(shares[~inside].mean(0))
        weights[:size, bit] = odds.ravel()
        expected[:, bit] = (shares * odds).sum((1, 2)) / len(ORDERS)
    low = np.where(code > 0, expected, np.inf).min(0)
    high = np.where(code < 0, expected, -np.inf).max(0)
    high = np.where(np.isfinite(high), high, low - 1)
    return LanguageModel(languages, code, weights, (low + high) / 2, np.maximum((low - high) / 2, 1e-3))


def margins(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """For every text and bit, how far the text lies on the side of 1 (positive) or -1; 1 is usual for a text of a learnt language."""
    numbers, starts = ngram_numbers(texts)
    total = np.zeros((len(starts) - 1, model.weights.shape[1]))
    known = np.zeros(len(starts) - 1)
    for first in range(0, int(starts[-1]), SLICE):
        last = min(first + SLICE, int(starts[-1]))
        a, b = np.searchsorted(starts, first, "right") - 1, np.searchsorted(starts, last, "left")
        rows = np.arange(a, b)[starts[a + 1 : b + 1] > starts[a:b]]
        cuts = np.maximum(starts[rows], first) - first
        for one in numbers:
            total[rows] += np.add.reduceat(model.weights[one[first:last]], cuts, axis=0)
            known[rows] += np.add.reduceat((one[first:last] < len(model.weights) - 1).astype(np.int64), cuts)
    return (total / np.maximum(known, 1)[:, None] - model.middle) / model.spread


def decode(margin: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The place of the nearest codeword for every text, and a score from 0 to 1 for how much nearer it is than all others."""
    loss = np.logaddexp(0, -2 * model.codewords[None] * np.clip(margin, -4, 4)[:, None]).sum(2)
    near = np.exp(loss.min(1, keepdims=True) - loss)
    return loss.argmin(1), 1 / near.sum(1)


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, lang_pred, score, ambiguous`` for every row, from its whole text.

    A NULL text, one without a letter, and any text when there is no model get the language ``und``, score 0, and count as
    ambiguous. Repeated rows each get their own; an empty table gives no rows; columns other than the two are not read.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                some = batch.slice(start, 200)
                texts = some.column(1)
                lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                if model and lettered.any():
                    places, sure = decode(margins(texts, model), model)
                    names[lettered] = np.array(model.languages, object)[places[lettered]]
                    scores[lettered] = sure[lettered]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(scores < SURE)], names=["id", "lang_pred", "score", "ambiguous"]
                )

    found = docs.select(id_col, text_col).mapInArrow(predict, f"id {id_type}, lang_pred string, score double, ambiguous boolean")
    return found.withColumnRenamed("id", id_col)
