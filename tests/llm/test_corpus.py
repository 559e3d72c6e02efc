"""The corpus operators against plain versions of what they compute, on small rows built here.

All texts are made up for the tests.
"""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from incident_analytics.llm import decontaminate, encoders, licenses, lines, packing, quality, repeats, simhash, token_counts, token_files
from incident_analytics.llm.queries import tokenizer

SYLLABLES = ["an", "the", "ing", "é", "ou", "ti", "er", "st", "ß", "on"]
ODD = [None, "", " ", "\n\n", "a", "a  b ", " x\t\ty\r\n", "<s>word</s> <|endoftext|> x", "▁ x▁▁y", "naïve ﬁ Å 中文 テスト", "don't we'll 12 3½", "x" * 5000, "é" * 3000]


def text(r, n):
    words = ["".join(r.choice(SYLLABLES) for _ in range(r.randint(1, 3))) for _ in range(n)]
    return " ".join(w + r.choice(["", "", "", ",", ".\n", "."]) for w in words)


def corpus(seed=1, n=60):
    r = random.Random(seed)
    texts = [text(r, r.randint(1, 120)) for _ in range(n)]
    texts += [t[: len(t) // 2] + text(r, 5) for t in texts[:15]] + texts[:10] + ODD
    return [(i, t, f"host{i % 2}", 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts in part repeated, odd ones, a repeated row, and columns whose names the operators use themselves."""
    rows = corpus()
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, source string, length int").repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, n_chars long")


def rows_of(df, *columns):
    return collections.Counter(tuple(r) for r in df.select(*columns).collect())


def expected(docs, f):
    return collections.Counter((r.doc_id, *f(r.text or "")) for r in docs.collect())


def test_token_counts_equal_the_model(docs, empty):
    path = tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    want = expected(docs, lambda t: (len(t.encode()), len(model.encode(t))))
    for head in (5, 100_000):
        assert rows_of(token_counts.token_counts(docs, path, head_size=head), "doc_id", "n_bytes", "n_tokens") == want
    assert token_counts.token_counts(empty, path).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(name):
    path = tokenizer(name)
    library, fast = Tokenizer.from_file(path), encoders.encoder(path)
    r = random.Random(5)
    signs = [chr(c) for c in range(9, 256) if c not in (0x1C, 0x1D)] + ["'s", "'LL", "  ", " \n", "İ", "Σ", "́"]
    texts = [t or "" for _, t, *_ in corpus(2)] + ["".join(r.choice(signs) for _ in range(60)) for _ in range(3000)]
    for t in texts:
        assert np.frombuffer(fast.encode(t), "<u4").tolist() == library.encode(t, add_special_tokens=False).ids, repr(t)


def plain_quality(t):
    words = re.findall(r"[^\x20\x09-\x0D]+", t)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    with_words = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    failed = n < 50 or 100 * len(covered) > 50 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(with_words) - len(set(with_words)), len(covered), failed


def test_quality_counts(spark, docs, empty):
    extra = [(1000, "a b c a b c a b # <x>\nq\nq\n \n \nq " * 9, "h", 1), (1001, "a a a a a", None, 1)]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    found = quality.assess(docs)
    assert rows_of(found, "doc_id", *quality.COUNTS, "base_failed") == expected(docs, plain_quality)
    assert not found.where("base_failed AND kept").count()
    assert quality.assess(empty).count() == 0 and quality.keep_good(empty).columns == empty.columns


def test_boilerplate_lines_go_and_copies_stay(spark):
    r = random.Random(3)
    banner = "Subscribe to our letter and never miss what is new here today."
    own = [(i, f"{banner}\n{text(r, 80)} {i}\n{banner}", "h", 0) for i in range(40)]
    spam = [(100 + i, f"{text(r, 6)} {i}\n" + "\n".join([banner] * 9), "h", 0) for i in range(5)]
    body = "\n".join(text(r, 20).replace("\n", " ") for _ in range(5))
    near = [(200 + i, body + f"\nedition {i}", "h", 0) for i in range(40)]
    docs = spark.createDataFrame(own + spam + near, "doc_id long, text string, source string, n_chars long")
    kept = {x.doc_id: x for x in quality.keep_good(docs).collect()}
    assert set(kept) == {x[0] for x in own + near}
    assert all(banner not in kept[i].text and kept[i].n_chars == len(kept[i].text) for i, *_ in own)
    assert all(kept[i].text == t for i, t, *_ in near)


def test_blocks_of_boilerplate_lines_go(spark):
    r = random.Random(4)
    menu, footer = "Home and news\nAll our topics\n\nWrite to us", "We use cookies on this site\nAll rights are ours"
    own = [(i, f"{menu}\n{text(r, 80)} {i}\n{footer}", "h", 0) for i in range(30)]
    stubs = [(100 + i, f"{text(r, 6)} {i}\n" + "\n".join([footer] * 9), "h", 0) for i in range(5)]
    body = [text(r, 20).replace("\n", " ") for _ in range(6)]
    near = [(200 + i, "\n".join([*body[:3], f"edition {i}", *body[3:]]), "h", 0) for i in range(40)]
    kept = {x.doc_id: x.text for x in quality.keep_good(spark.createDataFrame(own + stubs + near, "doc_id long, text string, source string, n_chars long")).collect()}
    assert set(kept) == {x[0] for x in own + near}
    assert all(kept[i].strip("\n") == t[len(menu) : -len(footer)].strip("\n") for i, t, *_ in own)
    assert all(kept[i] == t for i, t, *_ in near)


def plain_repeats(rows, length):
    first = {}
    for i, t in sorted(((i, (t or "").encode()) for i, t in rows), key=lambda x: x[0]):
        for k in range(len(t) - length + 1):
            first.setdefault(t[k : k + length], i)
    for i, t in rows:
        t = (t or "").encode()
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if first[t[k : k + length]] < i:
                gone[k : k + length] = [True] * length
        runs = [len(list(g)) for v, g in itertools.groupby(gone) if v]
        yield i, len(t), sum(runs), len(runs), hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()


@pytest.mark.parametrize("length", [12, 50])
def test_repeats_equal_a_search_of_all_strings(docs, empty, length, monkeypatch):
    found = repeats.remove_repeats(docs, length).collect()
    got = [(r.doc_id, r.n_bytes, sum(s.length for s in r.removed), len(r.removed), hashlib.sha256(r.kept).hexdigest()) for r in found]
    want = list(plain_repeats([(r.doc_id, r.text) for r in docs.collect()], length))
    assert collections.Counter(got) == collections.Counter(want) and sum(w[2] for w in want)
    assert repeats.remove_repeats(empty, length).count() == 0


def test_repeats_across_slices_and_crowded_triggers(spark):
    r = random.Random(9)
    shared = "the very same opening words of every text here"
    long = "".join(r.choice("abcd ") for _ in range(repeats.SLICE + 900))
    rows = [(0, long), (1, "x" + long[repeats.SLICE - 400 :]), (None, long[:300])]
    rows += [(i, f"{r.random()} {shared} {r.random()}") for i in range(2, 300)]
    got = {x.doc_id: (sum(s.length for s in x.removed), len(x.removed)) for x in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 40).collect()}
    want = {i: (n, k) for i, _, n, k, _ in plain_repeats([(10**9 if i is None else i, t) for i, t in rows], 40)}
    assert got == {None if i == 10**9 else i: v for i, v in want.items()}


def test_pieces_are_packed_without_gaps(docs, empty):
    path = tokenizer("byte_bpe_50k.json")
    library, size = Tokenizer.from_file(path), 64
    packed = packing.pack(packing.token_pieces(docs, path, 0, size), size, ["doc_id", "piece", "start"]).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in packed:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    want = expected(docs, lambda t: (tuple([*library.encode(t, add_special_tokens=False).ids, 0]),))
    for (i, ids), times in want.items():
        pieces = sorted({(p.piece, p.start, bytes(p.ids)) for p in by_doc[i]})
        assert np.frombuffer(b"".join(x[2] for x in pieces), "<u4").tolist() == list(ids) and len(by_doc[i]) == times * len(pieces)
        assert all(len(x[2]) == 4 * size for x in pieces[1:])
    for parts in by_sequence.values():
        ends = list(itertools.accumulate(n for _, n in sorted(parts)))
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= size
    total = sum(p.length for p in packed)
    assert len(by_sequence) <= 1.03 * total / size + 1
    assert packing.pack(packing.token_pieces(empty, path, 0, size), size, ["doc_id", "piece"]).count() == 0


def test_runs_equal_best_fit_piece_by_piece():
    r = random.Random(4)
    for _ in range(30):
        capacity = r.randint(5, 60)
        lengths = sorted((r.randint(1, capacity) for _ in range(200)), reverse=True)
        gaps = []
        for n in lengths:
            fits = [g for g in gaps if g >= n]
            if fits:
                gaps.remove(min(fits))
            gaps.append((min(fits) if fits else capacity) - n)
        runs = packing.match_runs(collections.Counter(lengths), capacity)
        assert len({s + k for _, _, n, each, s, _ in runs for k in range(-(-n // each))}) == len(gaps)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def classes(pairs, n):
    """The smallest member of each one's class, by a plain search."""
    first = list(range(n))
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            if first[i] != first[j]:
                first[i] = first[j] = min(first[i], first[j])
                changed = True
    return first


@pytest.mark.parametrize("edits", [{6: 1}, {6: 2}, lines.EDITS])
def test_similar_lines_equal_all_edit_distances(spark, edits):
    r = random.Random(8)
    found = []
    for n in [*range(6, 24), *range(6, 16), 31, 33, 39, 60, 119, 124, 200]:
        line = [r.choice("abcdefgh") for _ in range(n)]
        for _ in range(8):
            other = list(line)
            for _ in range(min(r.randint(0, 6), r.randint(0, 4))):
                at = r.randrange(len(other) + 1)
                other[at : at + r.randint(0, 1)] = r.choice([[], ["a"], ["é"], ["new"]])
            found.append(other)
    found = sorted({tuple(x) for x in found if len(x) >= 6})

    def allowed(*pair):
        return max(n for start, n in edits.items() if start <= min(map(len, pair)))

    close = [(i, j) for i, j in itertools.combinations(range(len(found)), 2) if abs(len(found[i]) - len(found[j])) <= 4]
    close = [(i, j) for i, j in close if edit_distance(found[i], found[j]) <= allowed(found[i], found[j])]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(found)], "node long, line string").select(
        "node", F.size(lines.words(F.col("line"))).alias("length"), lines.coded(lines.words(F.col("line"))).alias("code")
    )
    pairs = {(x.a, x.b) for x in lines.similar_lines(table, edits).collect()}
    assert pairs <= set(close) and len(pairs) > 50
    assert classes(pairs, len(found)) == classes(close, len(found))


def joined_rows(df):
    """The most rows that a join made when ``df`` was collected."""
    def of(plan):
        name = plan.nodeName()
        inner = plan.executedPlan() if name.startswith("AdaptiveSparkPlan") else plan.plan() if "QueryStage" in name else None
        children = [inner] if inner else [plan.children().apply(i) for i in range(plan.children().size())]
        made = plan.metrics().apply("numOutputRows").value() if name.endswith("Join") else 0
        return max([made, *map(of, children)])

    return of(df._jdf.queryExecution().executedPlan())


def test_lines_that_share_a_passage_are_not_all_paired(spark):
    r = random.Random(3)
    found = [[str(r.randrange(10**6)) for _ in range(24)] + ["the", "same", "end", "of", "many", "lines", "in", "a", "table"] for _ in range(300)]
    found.append([*found[7][:5], "other", *found[7][6:]])
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(found)], "node long, line string").select(
        "node", F.size(lines.words(F.col("line"))).alias("length"), lines.coded(lines.words(F.col("line"))).alias("code")
    )
    links = lines.similar_lines(table, lines.EDITS)
    assert {(x.a, x.b) for x in links.collect()} == {(7, 300)}
    assert joined_rows(links) < 2 * len(found)


def test_words_of_lines(spark):
    rows = [("It's  5 o'CLOCK, «ÉTÉ» --",), ("日本語のテキスト",), ("... !",), ("",), (None,)]
    found = spark.createDataFrame(rows, "line string").select(lines.words(F.col("line")).alias("words")).collect()
    assert [x.words for x in found] == [["it", "s", "5", "o", "clock", "été"], list("日本語のテキスト"), [], [], None]


def test_short_lines_repeat_only_when_equal(spark):
    table = spark.createDataFrame([(1, "a = b;\n}\n{"), (2, "a + b;\n}\n]"), (3, "A = b;\n\u3000")], "doc_id long, text string")
    found = {x.doc_id: (x.n_lines, x.repeats) for x in lines.repeated_lines(table).collect()}
    assert found == {1: (3, []), 2: (3, [1]), 3: (2, [])}


def test_repeated_lines_go(spark, docs, empty):
    line = "This line of text stands in several documents, or nearly so"
    rows = [(5, f"{line}.\nown five", 1), (3, f"own three\n{line}!\n\n{line}.", 1), (9, f"{line}", 1), (7, None, 1), (8, "", 1), (9, f"{line}", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, class int")
    assert rows_of(lines.drop_repeated_lines(table), "doc_id", "text") == collections.Counter(
        [(5, "own five"), (3, f"own three\n{line}!\n"), (9, ""), (9, ""), (7, None), (8, "")]
    )
    assert lines.drop_repeated_lines(docs).count() == docs.count() and lines.drop_repeated_lines(empty).count() == 0


def test_licenses(spark, empty):
    r = random.Random(2)
    grant = licenses.NOTICES["MIT (grant)"]
    rows = [
        (1, text(r, 40) + "\nReleased under the MIT License.\n" + text(r, 9)), (2, text(r, 200)), (3, None), (4, "all rights\nRESERVED"),
        (5, text(r, 33) + " " + grant.replace("obtaining", "getting") + " " + text(r, 3)), (6, "Licensed under CC BY-NC 4.0."), (7, "all rights"),
        (8, text(r, 3) + " This work is licensed under the GNU General Public License, version 3."),
    ]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(x.doc_id, x.license) for x in found.collect()} == {
        (1, "MIT"), (4, "All rights reserved"), (5, "MIT (grant)"), (6, "CC-BY-NC-4.0"), (8, "GPL-3.0")
    }
    assert licenses.find_licenses(empty).count() == 0


def test_licenses_side_by_side_are_all_found(spark):
    header = "Copyright (c) The Authors. All rights reserved.\n" + licenses.NOTICES["BSD"].replace("permitted", "allowed")
    found = licenses.find_licenses(spark.createDataFrame([(1, header)], "doc_id long, text string"))
    assert {x.license for x in found.collect()} == {"BSD", "All rights reserved"}


def test_standard_license_headers(spark):
    gpl = """
     * This program is free software; you can redistribute it and/or modify
     * it under the terms of the GNU General Public License as published by
     * the Free Software Foundation; either version 2 of the License, or
     * (at your option) any later version."""
    texts = {
        gpl: "GPL-2.0", gpl.replace("General", "Affero General").replace("version 2", "version 3"): "AGPL-3.0", "// SPDX-License-Identifier: ISC\nint x;": "ISC",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0", "You may share it under the MIT license": "MIT", "Distributed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "This program is free software, and you can modify it if you like": None,
    }
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted((x.doc_id, x.license) for x in found.collect()) == [(i, x) for i, x in enumerate(texts.values()) if x]


def plain_simhash(t):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, radius=3):
    fps = [plain_simhash(t or "") for _, t in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if (fps[i] ^ fps[j]).bit_count() <= radius and group[i] != group[j]:
            a, b = group[i], group[j]
            group = [a if g == b else g for g in group]
    first = {g: min(i for (i, _), h in zip(rows, group) if h == g and i is not None) for g in group}
    return collections.Counter((i, fp, first[g]) for (i, _), fp, g in zip(rows, fps, group))


def test_near_duplicates_equal_all_comparisons(docs, empty, monkeypatch):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want = plain_groups(rows)
    for tile in (4096, 3):
        monkeypatch.setattr(simhash, "TILE", tile)
        found = simhash.near_duplicates(docs)
        assert collections.Counter((r.doc_id, r.fp % (1 << 64), r.component_id) for r in found.collect()) == want
    left = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in left.collect()) == sorted({c for _, _, c in want}) and left.columns == docs.columns
    assert simhash.drop_near_duplicates(empty).count() == 0


@pytest.mark.parametrize("blocks", [4, 5, 6])
def test_all_close_fingerprints_are_linked(spark, blocks):
    r = random.Random(blocks)
    fps = [r.getrandbits(64) for _ in range(200)]
    fps += [fp ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 5))) for fp in fps for _ in range(3)]
    fps = sorted(set(fps))
    table = spark.createDataFrame([(x - (1 << 64) if x >> 63 else x,) for x in fps], "fp long")
    links = {(x.a % (1 << 64), x.b % (1 << 64)) for x in simhash.fingerprint_links(table, 3, blocks).collect()}

    def groups(pairs):
        group = {x: x for x in fps}
        for a, b in pairs:
            if group[a] != group[b]:
                old, new = group[a], group[b]
                group = {k: new if v == old else v for k, v in group.items()}
        return {frozenset(k for k in fps if group[k] == g) for g in set(group.values())}

    assert groups(links) == groups([(a, b) for a, b in itertools.combinations(fps, 2) if (a ^ b).bit_count() <= 3])


def test_benchmark_passages_are_found(spark, empty):
    r = random.Random(6)
    items = [(i, text(r, 30)) for i in range(20)] + [(20, None), (21, "one short item of seven words here"), (22, "")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    words = items[4][1].split()
    for at in (3, 9, 16, 22):
        words[at] = "changed"
    docs = [
        (1, text(r, 300)), (2, text(r, 50) + " " + "".join(c if c == "ß" else c.upper() for c in items[2][1]) + " " + text(r, 9)), (3, text(r, 20) + " " + " ".join(words)), (4, None),
        (5, " ".join(items[7][1].split()[:14]) + " " + text(r, 30)), (6, text(r, 9) + " One short item, of seven words here!"), (7, "one short item of seven words"),
    ]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontaminate.benchmark_matches(table, benchmark).collect()
    assert {(x.doc_id, x.item_id) for x in found} == {(2, 2), (3, 4), (5, 7), (6, 21)}
    assert {x.doc_id for x in decontaminate.drop_contaminated(table, benchmark).collect()} == {1, 4, 7}
    assert decontaminate.benchmark_matches(empty, benchmark).count() == 0
    assert decontaminate.drop_contaminated(table, benchmark.limit(0)).count() == 7


def test_token_files_read_back(spark, docs, empty, scratch):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = token_files.read_token_files(spark, token_files.write_token_files(docs, scratch + "/a", path, 1, block_tokens=700)).orderBy("start").collect()
    ids = {r.doc_id: np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for r in docs.collect()}
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in docs.collect())
    assert all(bytes(r.ids) == ids[r.doc_id] and r.n_tokens == len(r.ids) // 4 for r in got)
    assert [r.start for r in got] == [0, *itertools.accumulate(r.n_tokens for r in got)][:-1]
    assert token_files.read_token_files(spark, token_files.write_token_files(empty, scratch + "/b", path, 1)).count() == 0


def test_compressed_tokens_expand_anywhere():
    r = np.random.default_rng(1)
    parts = [r.integers(0, 50_000, 9) for _ in range(30)]
    ids = np.concatenate([parts[k] for k in r.integers(0, 30, 4000)]).astype("<u4")
    symbols, rules, spans, base = token_files.compress(ids)
    assert len(symbols) < len(ids) / 5 and (token_files.expand(symbols, rules, base) == ids).all()
    for start, n in ((0, 5), (777, 1234), (len(ids) - 3, 3), (10, 0)):
        assert (token_files.tokens_at(symbols, rules, spans, base, start, n) == ids[start : start + n]).all()
    for odd in (np.empty(0, "<u4"), np.zeros(1, "<u4"), np.zeros(1000, "<u4")):
        symbols, rules, _, base = token_files.compress(odd)
        assert (token_files.expand(symbols, rules, base) == odd).all()


@pytest.mark.parametrize("bits", [3, 17, 32])
def test_pairs_are_counted_as_by_numpy(bits):
    r = np.random.default_rng(bits)
    for n in (0, 1, 5000):
        left, right = (r.choice(r.integers(0, 1 << bits, 50, np.uint64), n) for _ in range(2))
        pairs = left << np.uint64(32) | right
        expected = np.unique(pairs, return_inverse=True, return_counts=True)
        assert all(np.array_equal(a, b) for a, b in zip(token_files.counted(pairs), expected))


def test_words_between_white_space_are_encoded_as_by_the_library():
    path = tokenizer("word_bpe_49k.json")
    text = "Don't stop, l'été: 50µm (naïve)\tÿes!!\r\nit's 'tis 3rd a1b2 x² ×÷ ªº end."
    for _ in range(2):  # from the library's rules first, then from what is kept
        ids = np.frombuffer(encoders.encoder(path).encode(text), "<u4").tolist()
        assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_texts_share_the_encoding_of_their_words(monkeypatch):
    path, sent = tokenizer("word_bpe_49k.json"), []
    fast, library = encoders.Encoder(path), Tokenizer.from_file(path)

    class Counting:
        def encode_to_numpy(self, text, kept=fast.encoding):
            sent.append(text)
            return kept.encode_to_numpy(text)

    monkeypatch.setattr(fast, "encoding", Counting())
    texts = ["", " \n", "It's a red, red rose.", "中文 <|endoftext|> a", " a\trose... is\r\n(a) ROSE ", "x1y22"] * 40
    found = [np.frombuffer(ids, "<u4").tolist() for ids in fast.encode_all(texts)]
    assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert sum(map(len, sent)) < 100 and list(fast.encode_all([])) == []


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert packed.select("doc_id").distinct().count() > 50


def test_checksum_is_that_of_zlib(spark):
    data = np.arange(99, dtype="<u4").tobytes()
    assert spark.createDataFrame([(bytearray(data),)], "b binary").select(F.crc32("b")).first()[0] == zlib.crc32(data)
