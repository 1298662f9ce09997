import numpy as np
import pytest

from shoplens.llm.whitening import OFFSET, count_above, leading_eigenvectors, tridiagonal, whiten

SCHEMA = "vec_id bigint, embedding array<float>, n int, component string"


@pytest.mark.parametrize("values", [
    [5.0, 4.0, 3.0, 2.0, 1.0, 0.5],
    [3.0, 3.0, 3.0, 1.0, 1.0, 0.0],
    [2.0, 2.0 - 1e-13, 1e-9, 0.0, 0.0, 0.0],
    [0.0] * 6,
    list(np.random.default_rng(5).uniform(0, 1, 90)),
])
def test_eigenvectors_against_known_spectra(values):
    """Spread, equal, nearly equal and vanishing eigenvalues behind a random rotation."""
    n = len(values)
    q = np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))[0]
    matrix = q * np.array(values) @ q.T
    matrix = (matrix + matrix.T) / 2
    want = np.linalg.eigvalsh(matrix)[::-1]
    diagonal, beside, _ = tridiagonal(matrix)
    for shift in np.random.default_rng(1).uniform(-0.5, 5.5, 30):
        if np.abs(want - shift).min() > 1e-9:
            assert count_above(diagonal, beside, shift) == (want > shift).sum()
    got, vectors = leading_eigenvectors(matrix, min(n, 40))
    assert np.allclose(got, want[: len(got)], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(got)), atol=1e-11)
    assert np.allclose(vectors @ matrix, got[:, None] * vectors, atol=1e-11)


def test_one_and_two_dimensions():
    assert leading_eigenvectors(np.array([[4.0]]), 1)[0] == [4.0]
    assert np.allclose(leading_eigenvectors(np.array([[2.0, 1.0], [1.0, 2.0]]), 2)[0], [3, 1])


def test_against_all_rows_at_once(spark):
    r = np.random.default_rng(2)
    vectors = (r.normal(size=(800, 48)) @ r.normal(size=(48, 48)) / 9).astype(np.float32)
    vectors[700:] = vectors[0]
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [float("nan")] * 48, [float("inf")] + [1.0] * 47, [None] + [1.0] * 47, [1.0, 2.0]]
    rows += [(1000 + i, v, 1, None) for i, v in enumerate(odd)] + [(None, vectors[5].tolist(), 1, ""), (3, vectors[3].tolist(), 1, "")]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(7)).toPandas()
    kept = np.concatenate([vectors, vectors[[5, 3]]])
    x = np.floor(64 * kept.astype(float)).astype(np.int64) + OFFSET
    n, total = len(x), x.sum(axis=0)
    assert len(got) == 32 * n and (got["n"] == n).all() and got.identity_error.max() < 1e-9
    assert got.identity_error.nunique() == 1 and set(got.vec_id.dropna()) == set(range(800))
    values, axes = np.linalg.eigh(np.cov(x - total / n, rowvar=False, bias=True))
    for component, part in got[got.vec_id.notna() & (got.vec_id != 3)].groupby("component"):
        part = part.sort_values("vec_id")
        own = np.delete(np.arange(800), 3)
        want = (x - total / n)[own] @ axes[:, -component] / np.sqrt(values[-component])
        sign = np.sign(want[0] * part.whitened.iloc[0])
        assert np.allclose(part.whitened, sign * want, atol=1e-7)
        assert np.allclose(part.explained, values[-component] / values.sum(), rtol=1e-9)
        assert (part.deviation.to_numpy() == ((n * x - total)[own] ** 2).sum(axis=1)).all()


def test_few_or_equal_vectors(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, 1, "")], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(i, [1.0, 2.0, 3.0], 1, "") for i in range(5)], SCHEMA)).count() == 0
    got = whiten(spark.createDataFrame([(i, [float(i % 2), 2.0, 3.0], 1, "") for i in range(4)], SCHEMA)).collect()
    assert [abs(r.whitened) for r in got] == [1.0] * 4 and {(r.component, r.explained) for r in got} == {(1, 1.0)}


def test_huge_entries_have_no_exact_deviation(spark):
    got = whiten(spark.createDataFrame([(1, [3e38, 0.0], 1, ""), (2, [0.0, 1.0], 1, "")], SCHEMA)).collect()
    assert len(got) == 2 and all(r.deviation is None and abs(r.whitened) == 1 for r in got)
