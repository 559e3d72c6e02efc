"""Language identification on made-up languages: held-out accuracy, plain scores, odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from incident_analytics.llm import languages

SYLLABLES = {"aa": ["ka", "to", "mi", "é"], "bb": ["sch", "ung", "ü", "er"], "cc": ["ción", "os", "ñe", "la"], "dd": ["th", "ing", "ou", "er"]}


def text(r, lang, n):
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randint(1, 4))) for _ in range(n)).capitalize() + "."


def rows(seed, n, first=0):
    r = random.Random(seed)
    return [(first + i, text(r, lang := r.choice(sorted(SYLLABLES)), r.randint(3, 60)), lang, "x") for i in range(n)]


COLUMNS = "doc_id long, text string, lang string, score string"


def test_held_out_accuracy_and_odd_rows(spark):
    model = languages.learn(spark.createDataFrame(rows(1, 300) + [(900, None, "aa", ""), (901, "12 !", "zz", ""), (902, "text", None, "")], COLUMNS))
    assert model.languages[:4] == sorted(SYLLABLES)
    fresh = rows(2, 200, 1000)
    odd = [(1, None, None, ""), (2, "", None, ""), (3, "12 - 3!", None, ""), (4, fresh[0][1] * 3000, fresh[0][2], ""), fresh[1]]
    found = languages.identify(spark.createDataFrame(fresh + odd, COLUMNS).repartition(3), model).collect()
    assert len(found) == 205
    got = {r.doc_id: r for r in found}
    assert np.mean([got[i].lang_pred == lang for i, _, lang, _ in fresh]) > 0.98
    assert all(got[i].lang_pred == "und" and got[i].score == 0 and got[i].ambiguous for i in (1, 2, 3))
    assert got[4].lang_pred == fresh[0][2] and all(0 <= r.score <= 1 for r in found)


def test_without_labels_and_with_one_language(spark):
    unlabelled = spark.createDataFrame([(1, "some text", None, "")], COLUMNS)
    assert languages.learn(unlabelled) is None
    assert languages.identify(unlabelled, None).first().lang_pred == "und"
    one = spark.createDataFrame([(1, "some text", "aa", "")], COLUMNS)
    assert languages.identify(one, languages.learn(one)).first().lang_pred == "aa"
    assert languages.identify(one.where("false"), languages.learn(one)).count() == 0


def test_margins_equal_plain_sums(monkeypatch):
    """Texts over several slices, one after the other, against sums over each text alone."""
    monkeypatch.setattr(languages, "SLICE", 50)
    r = np.random.default_rng(1)
    size = (len(languages.ORDERS) << languages.HASHED_BITS) + 1
    weights = r.normal(size=(size, 3)).astype(np.float32)
    weights[-1] = 0
    model = languages.LanguageModel(["a"], np.ones((1, 3)), weights, np.zeros(3), np.ones(3))
    texts = ["abc", "", "Éa", None, "x", text(random.Random(1), "bb", 40), " 1 ", "yz" * 70]
    got = languages.margins(pa.array(texts), model)
    for one, margin in zip(texts, got):
        data = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in (one or "").lower().encode())
        total, n = np.zeros(3), 0
        for k, order in enumerate(languages.ORDERS):
            for i in range(len(data) - order + 1):
                number = int.from_bytes(data[i : i + order], "little") * 2654435761 % 2**32 >> 32 - languages.HASHED_BITS
                total, n = total + weights[number + (k << languages.HASHED_BITS)], n + 1
        assert margin == pytest.approx(total / max(n, 1), abs=1e-5)


@pytest.mark.parametrize("n", [2, 4, 6, 7, 30])
def test_codewords_lie_apart(n):
    code = languages.codewords(n)
    apart = min((code[i] != code[j]).sum() for i in range(n) for j in range(i))
    assert apart >= (2 ** (n - 2) if n <= languages.ALL_DIVISIONS else code.shape[1] / 5)
    assert (abs(code.sum(0)) < n).all()
