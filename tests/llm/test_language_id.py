import random

import numpy as np
import pyarrow as pa

from shoplens.llm.language_id import LanguageFilters, _grams, identify_languages, learn_languages

SCHEMA = "doc_id bigint, text string, lang string, lang_pred int, score string"


def invented_language(name):
    """A maker of texts from word parts of their own; some parts are common to all."""
    r = random.Random(name)
    parts = ["".join(r.choice("abcdefghijklmnopqrstuvwxyzäéñ") for _ in range(r.randint(2, 3))) for _ in range(40)]

    def text(seed, n):
        s = random.Random(f"{name} {seed}")
        words = ("".join(s.choice([*parts, "er", "on"]) for _ in range(s.randint(1, 3))) for _ in range(n))
        return " ".join(w.title() if s.random() < 0.2 else w for w in words)

    return text


def test_held_out_texts_of_many_languages(spark):
    """More languages than one mask column holds; a twentieth of the labels is wrong."""
    names = [f"l{i}" for i in range(70)]
    makers = {n: invented_language(n) for n in names}
    rows = [(i, makers[n](i, 120), names[i % 70] if i % 20 == 0 else n, 1, "x") for i in range(20) for n in names]
    filters = learn_languages(spark.createDataFrame(rows, SCHEMA))
    assert sorted(filters.languages) == sorted(names) and filters.masks.shape[1] == 2
    tests = [(1000 * k + i, makers[n](k + 100, 1 + 20 * k), None, 1, "x") for k in range(3) for i, n in enumerate(names)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(tests, SCHEMA), filters).collect()}
    right = [[got[1000 * k + i].lang_pred == n for i, n in enumerate(names)] for k in range(3)]
    assert np.mean(right[0]) > 0.6 and np.mean(right[1]) > 0.98 and np.mean(right[2]) == 1
    assert all(0 <= r.score <= 1 for r in got.values())


def test_odd_texts(spark):
    text = invented_language("a")
    learned = [(1, text(1, 500), "a", 1, ""), (2, invented_language("b")(1, 400), "b", 1, ""), (3, text(2, 5), None, 1, "")]
    filters = learn_languages(spark.createDataFrame([*learned, (4, None, "c", 1, ""), (5, "12 !", "d", 1, "")], SCHEMA))
    assert filters.languages == ["a", "b"]
    texts = [None, "", " \n", "12 + 3 = ?", "漢字", "x", text(3, 200_000), text(4, 30) + " 99", text(4, 30).upper(), text(4, 30)]
    rows = [(i if i else None, t, None, 1, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(spark.createDataFrame(rows + rows[-1:], SCHEMA), filters).collect()}
    assert [got[i or None] for i in range(4)] == [("und", 0.0)] * 4
    # Letters of an unknown script: no filter has them, and the language with the most text wins the tie.
    assert got[4] == ("a", 0.0)
    assert got[6][0] == "a" and got[7] == got[8] == got[9]


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], SCHEMA)
    filters = learn_languages(empty)
    assert identify_languages(empty, filters).count() == 0
    rows = identify_languages(spark.createDataFrame([(1, "some text", "en", 1, "")], SCHEMA), filters).collect()
    assert [tuple(r) for r in rows] == [(1, "und", 0.0)]


def test_filters_find_every_language_of_an_ngram():
    r = np.random.default_rng(1)
    grams, owners = r.integers(0, 1 << 32, 6000).astype(np.uint64), r.integers(0, 70, 6000)
    filters = LanguageFilters.of([str(i) for i in range(70)], grams, owners)
    found = filters.containing(grams)
    assert all(filters.has(found[i : i + 1], owner)[0] for i, owner in enumerate(owners))
    others = filters.containing(r.integers(1 << 40, 1 << 41, 50_000).astype(np.uint64))
    measured = np.mean([filters.has(others, i).mean() for i in range(70)])
    assert abs(measured - filters.false_hits.mean()) < 0.2 * filters.false_hits.mean() + 1e-4


def test_ngrams_stay_within_texts():
    grams = [(int(g).to_bytes(4).lstrip(b"\0"), int(r)) for codes, rows in _grams(pa.array(["Ab1c", None, "d"])) for g, r in zip(codes, rows)]
    assert sorted(grams) == sorted(
        [(b" ab", 0), (b"ab ", 0), (b"b c", 0), (b" c ", 0), (b" ab ", 0), (b"ab c", 0), (b"b c ", 0), (b" d ", 2)]
    )
