import collections
import math
import os
import re

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm.language_model import score_texts
from shoplens.llm.recurrent import CLASS_WORDS, CLASSES, HIDDEN, VOCABULARY, RecurrentModel


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_counts_and_base_scores(spark, prose):
    texts = [None, "", "a A b\x0bc", "É é", "x\x00 x", *[prose(i % 7, 30 + i) for i in range(60)], prose(1, 40_000)]
    rows = [(i if i else None, t, i % 3 == 2 if i else None, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean, n_tokens int")
    got = {r.doc_id: r for r in score_texts(docs).collect()}
    counts = collections.Counter(w for _, t, out, _ in rows if not out for w in words_of(t))
    total = sum(counts.values())
    for i, t, out, _ in rows:
        words = words_of(t)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known) == (bool(out), len(words), sum(counts[w] > 0 for w in words))
        assert r.train_tokens == total and math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_rows_from_a_shuffle_keep_their_counts(spark):
    """Small partitions, which Spark merges differently in each branch of a plan."""
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', cast(id % 50 as int))").alias("text"))
    docs = rows.groupBy("doc_id").agg(F.first("text").alias("text"), F.lit(False).alias("held_out"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    try:
        got = {r.doc_id: r.n_tokens for r in score_texts(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert got == {i: i % 50 + 1 for i in range(3000)}


def test_held_out_texts_are_likelier_than_by_counts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    got = score_texts(docs.withColumn("held_out", F.col("doc_id") % 7 == 2)).where("held_out")
    base, score, n = got.agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    print(base / n, score / n)
    assert score / n > base / n + 0.1


def test_sequences_are_learned_from_all_texts(spark):
    """Made-up texts: only the third with the largest hashed ids has a regular word order."""
    r = np.random.default_rng(5)
    names = [f"w{i}" for i in range(40)]
    ids = [x.id for x in spark.range(3000).orderBy(F.xxhash64("id")).collect()]
    texts = [" ".join(r.permutation(names * 4)) for _ in range(2000)] + [" ".join(names * 4)] * 1000
    rows = [(i, t, False) for i, t in zip(ids, texts)] + [(-1, texts[-1], True)]
    got = score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean"))
    base, score = got.where("held_out").select("base_score", "score").first()
    print(base, score)
    assert score > 0.5 * base


def test_training_reads_every_word():
    r = np.random.default_rng(2)
    model = RecurrentModel.new(r.integers(0, 50, VOCABULARY + 1))
    runs = [np.append(r.integers(1, VOCABULARY + 1, n), 0) for n in (0, 1, 130, 40_001)]
    assert model.train(iter(runs), 0.01) == sum(map(len, runs))
    assert all(np.isfinite(w).all() for w in model.weights.values())


def test_probabilities_sum_to_one_and_lanes_change_nothing():
    r = np.random.default_rng(0)
    model = RecurrentModel.new(r.integers(0, 50, VOCABULARY + 1))
    state = np.repeat(r.normal(size=(1, HIDDEN)).astype(np.float32), VOCABULARY + 1, axis=0)
    logs, _ = model.log_likelihood(state, np.arange(CLASSES * CLASS_WORDS + 1))
    assert math.isclose(np.exp(logs.astype(float)).sum(), 1, rel_tol=1e-4)
    texts = [np.append(r.integers(1, VOCABULARY + 1, n), 0) for n in [*r.integers(0, 90, 40), 700]]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    alone = []
    for text in texts:
        state, total = np.zeros((1, HIDDEN), np.float32), 0.0
        for before, word in zip([0, *text[:-1]], text):
            state = model.step(np.array([before]), state)[0]
            total += float(model.log_likelihood(state, np.array([word]))[0][0])
        alone.append(total)
    for lanes in (1, 7, 512):
        assert np.allclose(model.score(np.concatenate(texts), bounds, lanes), alone, rtol=1e-4)


def test_gradients():
    r = np.random.default_rng(1)
    model = RecurrentModel.new(r.integers(0, 50, VOCABULARY + 1))
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    read, said = r.integers(0, VOCABULARY + 1, (2, 5, 3))
    state = np.zeros((3, HIDDEN))
    _, grads, _ = model.window_gradients(read, said, state)
    for name, w in model.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), w.shape)
        w[at] += 1e-5
        up = -model.window_gradients(read, said, state)[0].sum()
        w[at] -= 2e-5
        down = -model.window_gradients(read, said, state)[0].sum()
        w[at] += 1e-5
        assert math.isclose((up - down) / 2e-5, grads[name][at], rel_tol=1e-3)


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id bigint, text string, held_out boolean")).count() == 0
