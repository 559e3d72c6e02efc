"""Token alignment against plain loops over whole texts (all texts are made up for the tests)."""

import collections
import hashlib
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from incident_analytics.llm import alignment
from incident_analytics.llm.encoders import byte_of_character
from incident_analytics.llm.queries import tokenizer

ODD = [None, "", " ", "\n\n", "a", "a  b ", " x\t\ty\r\n", "x\n y \n\n  z", "<s>word</s> <|endoftext|> x", "▁ x▁▁y", "naïve ﬁ Å 中文 テスト 🙂", "don't we'll 12 3½", "x" * 5000, "a\x1c b  c  d", "é" * 3000]


def texts(seed, n):
    r = random.Random(seed)
    parts = ["an", "the", "ing", "é", "ou", "ß", "12", ".", "\n", " ", "  ", "'s", "-", "中"]
    return ["".join(r.choice(parts) + r.choice(["", "", " "]) for _ in range(r.randint(1, 80))) for _ in range(n)]


def plain(rows):
    """Per row what the operator returns, from tokens of whole texts and loops over bytes."""
    a_lib, b_lib = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    a_lib.encode_special_tokens = True
    byte, found, documents = byte_of_character(), [], collections.Counter()
    for doc, text in rows:
        whole, tokens = (" " + (text or "")).encode(), []
        if text:
            a = [(i, bytes(byte[c] for c in a_lib.id_to_token(i))) for i in a_lib.encode(" " + text, add_special_tokens=False).ids]
            pieces = [(i, b_lib.id_to_piece(i)) for i in b_lib.encode(text)]
            b = [(i, bytes([int(p[3:5], 16)]) if b_lib.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
            if b"".join(x[1] for x in a) == whole == b"".join(x[1] for x in b):
                tokens = [a, b]
        links, groups, shared = [], [], 0
        if tokens:
            of = [[k for k, (_, x) in enumerate(side) for _ in x] for side in tokens]
            links = [(tokens[0][i][0], tokens[1][j][0]) for i, j in sorted(set(zip(*of)))]
            at, ends = [0, 0], [set(np.cumsum([len(x) for _, x in side]).tolist()) for side in tokens]
            for end in sorted(ends[0] & ends[1]):
                to = [side[end - 1] + 1 for side in of]
                group = [[str(i) for i, _ in side[x:y]] for side, x, y in zip(tokens, at, to)]
                groups.append("|".join(map(",".join, group)))
                shared += len(group[0]) * len(group[1])
                at = to
        documents.update(set(links))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        found.append(((doc, *(len(side) for side in tokens or [[], []]), len(groups), len(links), shared), links, digest))
    best = collections.defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    return collections.Counter((*first, sum(documents[x] == best[x[0]] for x in links), sum(documents[x] for x in links), digest) for first, links, digest in found)


@pytest.mark.parametrize("head_size", [0, 20, 100_000])
def test_equals_plain_loops(spark, head_size, monkeypatch):
    rows = list(enumerate(texts(1, 150) + ODD))
    rows += rows[:5]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, pair long, id string").repartition(4)
    found = alignment.align_corpus(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"), head_size=head_size)
    assert collections.Counter(map(tuple, found.collect())) == plain(rows)


def test_only_words_with_unusual_characters_go_to_the_slower_library():
    tool, asked = alignment.Aligner(tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")), []

    class Recording:
        def encode(self, text, kept=tool.a, **options):
            asked.append(text)
            return kept.encode(text, **options)

    tool.a = Recording()
    found = list(tool.texts(["don't stop, <|endoftext|> naïve", "a 中文 rose"]))
    assert asked == [" 中文"] and all(numbers[0] for numbers, *_ in found)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_corpus(empty, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).count() == 0


def test_product_equals_dense_matrices():
    r = np.random.default_rng(2)
    for _ in range(30):
        a, b = r.random((5, 7)) < 0.4, r.random((7, 4)) < 0.4
        rows = [alignment.Rows(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1]) for m in (a, b)]
        got, dense = alignment.product(*rows), np.zeros((5, 4), int)
        dense[np.repeat(np.arange(5), got.sizes()), got.columns] = got.values
        assert (dense == a.astype(int) @ b.astype(int)).all()
        assert (alignment.row_lengths(*rows) == (a.astype(int) @ b.astype(int)).sum(1)).all()
        back = alignment.transposed(rows[0], 7)
        assert (np.repeat(np.arange(7), back.sizes()) == np.nonzero(a.T)[0]).all() and (back.columns == np.nonzero(a.T)[1]).all()
