import collections
import re

from pyspark.sql import functions as F

from shoplens.llm.mixing import mix_plan, mix_sources, source_targets, word_count


def targets_by_resharing(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, cut at the limit, share the excess again until nobody is above."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = [s for s in order if s not in full]
        target = {s: most * sizes[s] for s in full} | {
            s: left * weight[s] / sum(weight[x] for x in free) for s in free
        }
        above = {s for s in free if target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def test_targets_equal_repeated_resharing(spark):
    sizes = {"a": 10, "B": 4000, "c": 0, "d": 35, None: 900, "é": 3, "zz": 120}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    want = targets_by_resharing(sizes)
    assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_mix_meets_every_target(spark, prose):
    """Sources of very different size, with empty, null, repeated and long texts."""
    rows = [(i, prose(i, 1 + i % 40), "big", 0) for i in range(300)]
    rows += [(1000 + i, prose(i, 9), "small", 0) for i in range(20)] + [(2000, prose(5, 20_000), None, 0)]
    rows += [(3000, None, "small", 0), (3001, "", "none", 0), (None, " a\x0bb ", "small", 0), (7, prose(7, 8), "big", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    plan = mix_plan(docs).select("row.source", "row.doc_id", "size", "source_size", "target", "taken")
    got = plan.collect()
    assert len(got) == len(rows) and sorted(got, key=str) == sorted(plan.collect(), key=str)
    taken, target = collections.Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("n")).collect()}
    assert words == {s: n for s, n in taken.items() if n}


def test_word_count(spark):
    texts = [None, "", " ", "a", " a\t\x0b b\n", "\xa0 é x", "x\x00y z"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(word_count(F.col("t"))).collect()
    assert [r[0] for r in got] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id bigint, text string, source string")).count() == 0
