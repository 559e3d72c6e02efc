"""Which tokens of two tokenizers cover the same bytes of a text, and which pairs belong together across a corpus.

A token's row in an incidence matrix marks the bytes that it covers. The product of one tokenizer's matrix with
the other's transpose links every two tokens that overlap. Where tokens of both end at the same byte a group
ends; the product of the token-group matrices links all tokens that share one. Matrices are kept as
compressed rows and multiplied row by row.

Neither tokenizer joins a space to what comes before it, so a text's matrices are block-diagonal with one block for each
word. Each distinct word is therefore aligned once per process, and a text puts its words' results together.
"""

from __future__ import annotations

import dataclasses
import functools
import hashlib
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from incident_analytics.llm.encoders import UNUSUAL, byte_of_character, encoder
from incident_analytics.llm.storage import saved

#: Linked id pairs whose counts every task holds; the counts of all others are joined by shuffle.
HEAD_SIZE = 200_000
#: Words whose alignment a process keeps.
CACHED_WORDS = 300_000
#: A text is cut before a space that follows a character other than white space.
CUT = re.compile(r"(?<=\S)(?= )")
SPACE_BESIDE_SPACE = re.compile(r"\s |\s\Z")


@dataclasses.dataclass
class Rows:
    """A sparse matrix by rows: row ``i`` has entries in columns ``columns[ends[i]:ends[i + 1]]``, all 1 unless ``values`` says more."""

    ends: np.ndarray
    columns: np.ndarray
    values: np.ndarray | None = None

    def sizes(self) -> np.ndarray:
        return np.diff(self.ends)


def transposed(m: Rows, width: int) -> Rows:
    order = np.argsort(m.columns, kind="stable")
    rows = np.repeat(np.arange(len(m.ends) - 1), m.sizes())
    return Rows(np.concatenate([[0], np.cumsum(np.bincount(m.columns, minlength=width))]), rows[order])


def row_lengths(a: Rows, b: Rows) -> np.ndarray:
    """How many terms each row of the product has: its entries, where no two terms meet in one column."""
    terms = np.concatenate([[0], np.cumsum(b.sizes()[a.columns])])
    return np.diff(terms[a.ends])


def product(a: Rows, b: Rows) -> Rows:
    """``a`` times ``b``, both of ones: each row of ``a`` gathers the rows of ``b`` that its entries name and adds them up."""
    sizes = b.sizes()[a.columns]
    firsts = np.cumsum(sizes) - sizes
    columns = b.columns[np.arange(sizes.sum()) - np.repeat(firsts - b.ends[a.columns], sizes)]
    rows = np.repeat(np.repeat(np.arange(len(a.ends) - 1), a.sizes()), sizes)
    order = np.lexsort((columns, rows))
    rows, columns = rows[order], columns[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
    first = np.flatnonzero(new)
    values = np.diff(np.append(first, len(rows)))
    return Rows(np.searchsorted(rows[first], np.arange(len(a.ends))), columns[first], values)


@dataclasses.dataclass
class Alignment:
    """Tokens of one text by both tokenizers: ``links`` has the overlap in bytes of every linked pair, the groups are numbered from 0."""

    links: Rows
    group_a: np.ndarray
    group_b: np.ndarray
    group_links: np.ndarray


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Align tokens of the given sizes in bytes, which cover the same text."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    size = int(ends_a[-1]) if len(ends_a) else 0
    bytes_a = Rows(np.concatenate([[0], ends_a]).astype(np.int64), np.arange(size))
    bytes_b = Rows(np.concatenate([[0], ends_b]).astype(np.int64), np.arange(size))
    links = product(bytes_a, transposed(bytes_b, size))
    shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
    in_groups_a = Rows(np.arange(len(group_a) + 1), group_a)
    in_groups_b = Rows(np.arange(len(group_b) + 1), group_b)
    return Alignment(links, group_a, group_b, row_lengths(in_groups_a, transposed(in_groups_b, len(shared))))


class Aligner:
    """Aligns the tokens of a byte-level ``tokenizers`` file (A) with those of a SentencePiece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a process per core
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.fast_a = encoder(path_a).encoding
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        byte = byte_of_character()
        tokens = self.a.get_vocab()
        self.bytes_a = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.bytes_a[i] = bytes(map(byte.__getitem__, token)) if all(c in byte for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.space = self.b.piece_to_id("▁")
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in table], np.int64) for table in (self.bytes_a, self.bytes_b))
        # Every id as text with the sign that follows it: A's ids end with a bar after a group's last one, B's with a semicolon.
        self.signed = np.array([f"{i}{sign}" for table, last in ((self.bytes_a, "|"), (self.bytes_b, ";")) for sign in (",", last) for i in range(len(table))], object)
        self.words: dict[str, tuple | None] = {}

    def learn(self, words: list[str]) -> None:
        """Align words, each with the space before it; one that a tokenizer doesn't give back as it is gets None."""
        # Only characters whose class can differ between the libraries need the slower one.
        ids_a = [self.a.encode(w, add_special_tokens=False).ids if UNUSUAL.search(w) else self.fast_a.encode_ordinary(w) for w in words]
        ids_b = [ids or [self.space] for ids in self.b.encode([w[1:] for w in words], num_threads=1)]

        def same(ids: list[int], table: list[bytes], text: str) -> bool:
            return b"".join(map(table.__getitem__, ids)) == text.encode()

        flat, whole = itertools.chain.from_iterable, "".join(words)
        if not (same(flat(ids_a), self.bytes_a, whole) and same(flat(ids_b), self.bytes_b, whole)):
            good = [same(a, self.bytes_a, w) and same(b, self.bytes_b, w) for w, a, b in zip(words, ids_a, ids_b)]
            self.words.update((w, None) for w, ok in zip(words, good) if not ok)
            words, ids_a, ids_b = (list(itertools.compress(x, good)) for x in (words, ids_a, ids_b))
        if not words:
            return
        a, b = (np.array(list(flat(ids)), np.int64) for ids in (ids_a, ids_b))
        found = align(self.sizes_a[a], self.sizes_b[b])
        pairs = (np.repeat(a, found.links.sizes()) << 32 | b[found.links.columns]).tobytes()
        # The ids' texts in the order of groups, A's before B's.
        last_a, last_b = (np.append(g[1:] != g[:-1], True) for g in (found.group_a, found.group_b))
        number = np.concatenate([a + len(self.bytes_a) * last_a, b + 2 * len(self.bytes_a) + len(self.bytes_b) * last_b])
        order = np.argsort(np.concatenate([2 * found.group_a, 2 * found.group_b + 1]), kind="stable")
        signed = self.signed[number[order]].tolist()
        n_a, n_b = (np.array(list(map(len, ids))) for ids in (ids_a, ids_b))
        ends_a, ends = np.cumsum(n_a), np.cumsum(n_a + n_b)
        groups = np.diff(found.group_a[ends_a - 1], prepend=-1)
        links = found.links.ends[ends_a]
        together = np.add.reduceat(found.group_links, ends_a - n_a)
        rows = zip(words, *(x.tolist() for x in (n_a, n_b, groups, np.diff(links, prepend=0), together, links, ends)))
        for word, one_a, one_b, n_groups, n_links, n_together, link, end in rows:
            self.words[word] = one_a, one_b, n_groups, n_links, n_together, pairs[8 * (link - n_links) : 8 * link], "".join(signed[end - one_a - one_b : end])

    def texts(self, texts: list[str | None]) -> Iterator[tuple[list[int], str, np.ndarray, np.ndarray]]:
        """Numbers, groups, distinct linked pairs and how often each occurs, for every text."""
        split = []
        for text in texts:
            spaced = " " + text if text else ""
            split.append((CUT.split(spaced) if SPACE_BESIDE_SPACE.search(spaced) else [" " + w for w in spaced[1:].split(" ")]) if text else [])
        new = {w for words in split for w in words} - self.words.keys()
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words.clear()
            new = {w for words in split for w in words}
        if new:
            self.learn(sorted(new))
        for words in split:
            parts = [self.words[w] for w in words]
            if not parts or None in parts:
                yield [0] * 5, "", np.empty(0, np.int64), np.empty(0, np.int64)
                continue
            columns = list(zip(*parts))
            pairs, times = np.unique(np.frombuffer(b"".join(columns[5]), np.int64), return_counts=True)
            yield [sum(c) for c in columns[:5]], "".join(columns[6])[:-1], pairs, times


@functools.lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]


def aligned_documents(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row both tokenizers' alignment of a space and the whole text, saved so that no later step tokenizes again.

    ``n_a, n_b`` tokens, ``n_groups`` groups, ``n_links`` overlapping pairs, ``n_group_links`` pairs that share a group,
    ``groups_sha256`` of the groups' ids, and the distinct linked id pairs (A's id times 2^32 plus B's) with their ``times``.
    NULL and empty texts, and texts that a tokenizer doesn't give back byte for byte, have no tokens.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(path_a, path_b)
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                some = batch.slice(start, 250)
                numbers, groups, pairs, times = zip(*tool.texts(some.column(1).to_pylist()))
                ends = np.cumsum([0, *map(len, pairs)])
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x), pa.int64())) for x in (pairs, times)]
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), *[pa.array(n, pa.int64()) for n in zip(*numbers)], pa.array(digests), *lists],
                    names=["id", *COUNTS, "groups_sha256", "pairs", "times"],
                )

    columns = ", ".join(f"{c} bigint" for c in COUNTS)
    found = docs.select(id_col, text_col).mapInArrow(aligned, f"id {id_type}, {columns}, groups_sha256 string, pairs array<bigint>, times array<bigint>")
    return saved(found.withColumn("row", F.monotonically_increasing_id()), "aligned-documents")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n, best`` over a corpus: in how many documents two ids are linked, and whether that is the most for A's id."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "n", (F.col("n") == most).alias("best"))


def align_corpus(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text", head_size: int = HEAD_SIZE) -> DataFrame:
    """How well two tokenizers agree on every document, judged by how often they link the same ids in the whole corpus.

    Besides what :func:`aligned_documents` counts: ``n_best`` links whose pair is the commonest of its A id (ties
    included), and ``count_sum``, the pairs' document counts summed over the links. Repeated rows count as documents
    of their own, other columns are not read, and an empty table gives no rows.

    The ``head_size`` commonest pairs' counts go to every task, those of all other pairs are joined by pair.
    """
    aligned = aligned_documents(docs, path_a, path_b, id_col, text_col)
    counts = saved(pair_counts(aligned), "linked-pairs")
    common = counts.orderBy(F.desc("n"), "pair").limit(head_size).toArrow().sort_by("pair")
    head = docs.sparkSession.sparkContext.broadcast([common.column(c).to_numpy() for c in ("pair", "n", "best")])

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document with its sums over the common pairs, and one for each of its other pairs."""
        known, n, best = head.value
        names = ["row", "pair", "times", "n_best", "count_sum"]
        for batch in batches:
            rows, lists = batch.column(0).to_numpy(), batch.column(1)
            owner = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
            pairs, times = lists.flatten().to_numpy(), batch.column(2).flatten().to_numpy()
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            at, of, often = at[found], owner[found], times[found]
            sums = [np.zeros(len(rows), np.int64) for _ in range(2)]
            np.add.at(sums[0], of, often * best[at])
            np.add.at(sums[1], of, often * n[at])
            none = np.zeros(len(rows), np.int64)
            # No pair is negative: a document's own row finds no count, and these rows spread over all tasks.
            yield pa.RecordBatch.from_arrays([*map(pa.array, (rows, -1 - rows, none, *sums))], names=names)
            rest, none = ~found, np.zeros(int((~found).sum()), np.int64)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (rows[owner[rest]], pairs[rest], times[rest], none, none))], names=names)

    split = aligned.select("row", "pairs", "times").mapInArrow(weighed, "row bigint, pair bigint, times bigint, n_best bigint, count_sum bigint")
    sums = split.join(counts, "pair", "left").groupBy("row").agg(
        F.sum(F.col("n_best") + F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count_sum") + F.col("times") * F.coalesce("n", F.lit(0))).alias("count_sum"),
    )
    return aligned.join(sums, "row").select(F.col("id").alias(id_col), *COUNTS, "n_best", "count_sum", "groups_sha256")
