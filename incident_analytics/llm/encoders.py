"""Token ids of whole texts, equal to those of the ``tokenizers`` library, at several times its speed.

Merging runs in ``tiktoken`` over the vocabulary of the ``tokenizers`` file. Texts with
characters outside ASCII and Latin-1 letters and signs, or with the mark that opens special tokens, go to the
``tokenizers`` library itself: their special tokens and character classes are its own affair.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

#: The split of byte-level BPE vocabularies.
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The split of lower-cased word vocabularies, for Latin-1 text.
WORD = re.compile(r"[a-zªµºß-öø-ÿ]+|'(?:[stmd]|re|ve|ll)|[0-9²³¹¼-¾]|[^\sa-zªµºß-öø-ÿ0-9²³¹¼-¾]+")
UNUSUAL = re.compile(r"[^\t\n\r -~¡-¬®-ÿ]")
SPECIAL = "<|"
#: Closes a word in place of the vocabulary's ``</w>``; lower-cased text holds no capital.
END_OF_WORD = b"Z"
#: Texts of this many characters in all share the encoding of their words.
TOGETHER = 1 << 24


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}


class Encoder:
    """Encodes texts by a ``tokenizers`` file holding byte-level BPE, with or without word ends."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        bytes_of, end = byte_of_character(), model.get("end_of_word_suffix") or ""
        ranks = {}
        special = {t.content for t in self.library.get_added_tokens_decoder().values()}
        for token, i in model["vocab"].items():
            if token not in special:
                closed = bool(end) and token.endswith(end)
                body = token[: -len(end)] if closed else token
                ranks[bytes(map(bytes_of.__getitem__, body)) + END_OF_WORD * closed] = i
        pattern = f"[^{END_OF_WORD.decode()}]+{END_OF_WORD.decode()}" if end else BYTE_PATTERN
        self.encoding = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        #: Which ids end a word, in vocabularies that mark them.
        self.closes = None
        if end:
            self.closes = np.zeros(max(ranks.values()) + 1, bool)
            self.closes[[i for token, i in ranks.items() if token.endswith(END_OF_WORD)]] = True

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers, no special tokens added."""
        if SPECIAL in text or UNUSUAL.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if self.closes is None:
            return self.encoding.encode_to_numpy(text).astype("<u4", copy=False).tobytes()
        return next(self._by_runs([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """What :meth:`encode` gives for each text, faster where words have ends: those that texts share are encoded once."""
        if self.closes is None:
            yield from map(self.encode, texts)
            return
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= TOGETHER:
                yield from self._by_runs(group)
                group, size = [], 0
        yield from self._by_runs(group)

    def _by_runs(self, texts: list[str]) -> Iterator[bytes]:
        """Encode every distinct run of characters between white space, and put the texts together from these."""
        usual = [SPECIAL not in text and not UNUSUAL.search(text) for text in texts]
        # White space in such texts is ASCII.
        split = pc.ascii_split_whitespace(pa.array([text.lower() if fits else "" for text, fits in zip(texts, usual)], pa.string()))
        runs = split.values.dictionary_encode()
        distinct = pa.ListArray.from_arrays([0, len(runs.dictionary)], runs.dictionary)
        words = WORD.findall(pc.binary_join(distinct, " ")[0].as_py())
        ids = self.encoding.encode_to_numpy(END_OF_WORD.decode().join([*words, ""])).astype("<u4", copy=False)
        # A run's words have as many characters as the run, so both end at the same sums.
        word_chars = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        last_words = np.searchsorted(word_chars, np.cumsum(pc.utf8_length(runs.dictionary).to_numpy(), dtype=np.int64), "right")
        ends = np.append(0, np.flatnonzero(self.closes[ids]) + 1)[last_words]
        sizes = np.diff(ends, prepend=0)
        places, run = split.offsets.to_numpy(), runs.indices.to_numpy()
        for text, fits, start, stop in zip(texts, usual, places[:-1].tolist(), places[1:].tolist()):
            if not fits:
                yield self.encode(text)
                continue
            n = sizes[run[start:stop]]
            before = np.cumsum(n) - n
            yield ids[np.repeat(ends[run[start:stop]] - n - before, n) + np.arange(n.sum())].tobytes()


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a file, loaded once in each process."""
    return Encoder(path)
