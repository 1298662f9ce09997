import numpy as np

from shoplens.llm.vectors import codewords_for, filters_of, near_vector_groups

SCHEMA = "vec_id bigint, embedding array<float>, copies string"


def test_links_against_all_pairs(spark):
    """Random vectors with neighbours around the threshold, one crowd, exact copies and odd rows."""
    r = np.random.default_rng(4)
    base = r.normal(size=(300, 64))
    near = [b + r.normal(size=64) * np.linalg.norm(b) / 8 * s for b in base for s in r.uniform(0.2, 0.45, 3)]
    crowd = [base[0] + r.normal(size=64) * 0.05 for _ in range(1500)]
    vectors = np.concatenate([base, near, crowd, base[:40], base[:40] * 2]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [None] + [1.0] * 63, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(10_000 + i, v, "x") for i, v in enumerate(odd)], SCHEMA)
    got = near_vector_groups(table.withColumn("filters", table.copies))
    got = {x.vec_id: x for x in got.collect()}
    assert len(got) == len(rows) + len(odd)
    for i in range(len(odd)):
        assert (got[10_000 + i].n_links, got[10_000 + i].component_id, got[10_000 + i].kept) == (0, 10_000 + i, True)
    units = vectors.astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    found, want = np.array([got[i].n_links for i in range(len(rows))]), linked.sum(axis=1)
    assert (found <= want).all() and found.sum() >= 0.995 * want.sum()
    assert (found >= 0.99 * want).mean() > 0.97
    root = np.arange(len(rows))
    while (lower := np.minimum(root, np.where(linked, root, len(root)).min(axis=1))).tolist() != root.tolist():
        root = lower
    same = np.array([got[i].component_id for i in range(len(rows))]) == root
    assert same.mean() > 0.98


def test_comparisons_stay_level_and_neighbours_share_filters():
    """Random vectors stand for tables of growing size; their neighbours lie right at the threshold."""
    r = np.random.default_rng(3)
    a, b = r.normal(size=(2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    compared = []
    for size in (10_000, 100_000, 1_000_000):
        own, other = (filters_of(x, codewords_for(size)) for x in (a, b))
        assert np.mean([len(np.intersect1d(x, y)) > 0 for x, y in zip(own, other)]) > 0.99
        crowd = np.unique(np.concatenate(own), return_counts=True)[1]
        compared.append((crowd * (crowd - 1)).sum() / len(a) ** 2 * size)
    assert max(compared) < 2.5 * min(compared)


def test_empty_table(spark):
    assert near_vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0
