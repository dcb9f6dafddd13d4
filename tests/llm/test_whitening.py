import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm import folding
from halfstar.llm.corpus import SCHEMAS
from halfstar.llm.quantising import Quantiser, squared_distances
from halfstar.llm.spectra import Spectrum, rank_one_update
from halfstar.llm.whitening import fit_whitening, identity_error, is_finite, whiten
from tests.llm.support import with_clashing_columns

INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [None] * 20,
    [float("nan")] * 20,
    [0.0] * 19 + [float("-inf")],
]


def normal(*shape, seed=0):
    return np.random.default_rng(seed).normal(size=shape)


def embeddings(spark, vectors, partitions=2):
    rows = [(n % 100 or None, vector) for n, vector in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMAS["embeddings"]).repartition(partitions)


SPECTRA = {
    "spread": np.arange(30.0),
    "equal": np.ones(30),
    "zero": np.zeros(30),
    "graded": np.logspace(-25, 0, 30),
    "clustered": np.repeat([1, 2, 3], 10) + np.arange(30) * 3e-14,
}


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("length", [0, 1e-9, 1, 1e9])
def test_rank_one_update_returns_orthonormal_eigendecomposition(name, length):
    for seed in range(10):
        basis = np.linalg.qr(normal(30, 30, seed=seed))[0]
        direction = basis @ normal(30, seed=seed) ** (2 * seed + 1) * length
        expected = basis * SPECTRA[name] @ basis.T + np.outer(direction, direction)
        eigenvalues, eigenvectors = rank_one_update(SPECTRA[name], basis, direction)
        assert (np.diff(eigenvalues) >= 0).all()
        np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(30), 0, 1e-13)
        np.testing.assert_allclose(
            eigenvectors * eigenvalues @ eigenvectors.T,
            expected,
            0,
            1e-13 * eigenvalues[-1],
        )


@pytest.mark.parametrize("n_blocks", [1, 7, 200])
def test_incremental_and_merged_spectra_match_for_any_block_size(n_blocks):
    rows = normal(200, 6) @ normal(6, 9) + 50
    incremental = Spectrum.empty(9)
    merged = Spectrum.empty(9)
    for block in np.array_split(rows, n_blocks):
        incremental = incremental.with_rows(block)
        merged = merged.merged(Spectrum.empty(9).with_rows(block))
    for spectrum in (incremental, merged):
        np.testing.assert_allclose(spectrum.mean, rows.mean(axis=0))
        expected = np.linalg.eigvalsh(np.cov(rows.T, bias=True))
        np.testing.assert_allclose(spectrum.values / spectrum.n, expected, atol=1e-11)


def test_whitening_matches_direct_eigendecomposition(spark, monkeypatch):
    monkeypatch.setattr(folding, "FAN_IN", 2)
    rows = (
        np.vstack([normal(400, 20) @ normal(20, 20, seed=1), np.ones((200, 20))]) + 1e6
    )
    df = embeddings(spark, rows.tolist() + INVALID_VECTORS, 5)
    df = with_clashing_columns(df.withColumn("whitened", df.vec_id))
    model = fit_whitening(df, 4)

    variances, components = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(rows.T, bias=True))
    )
    components *= np.sign(components[np.abs(components).argmax(axis=0), range(20)])
    assert model.n == 600
    np.testing.assert_allclose(model.components, components[:, :4], atol=1e-8)
    np.testing.assert_allclose(model.explained, variances[:4] / variances.sum(), 1e-9)

    actual = whiten(df, model).collect()
    vectors, whitened = zip(
        *((row.embedding, row.whitened) for row in actual if row.whitened)
    )
    expected = (
        (vectors - rows.mean(axis=0)) @ components[:, :4] / np.sqrt(variances[:4])
    )
    assert (len(actual), len(whitened)) == (600 + len(INVALID_VECTORS), 600)
    np.testing.assert_allclose(whitened, expected, atol=1e-8)
    assert identity_error(df, model) < 1e-12
    assert identity_error(
        embeddings(spark, (2 * rows).tolist()), model
    ) == pytest.approx(3)


@pytest.mark.parametrize(
    ("vectors", "n_components"),
    [
        ([], 0),
        ([None, []], 0),
        ([[0.1, 0.7]] * 7, 0),
        ((normal(50, 2) @ normal(2, 6)).tolist(), 2),
        (np.vstack([np.eye(3), -np.eye(3)]).tolist(), 3),
    ],
    ids=["empty", "unusable", "equal", "flat", "tied"],
)
def test_drops_zero_variance_components(spark, vectors, n_components):
    df = embeddings(spark, vectors)
    model = fit_whitening(df)
    actual = [row.whitened or [] for row in whiten(df, model).collect()]
    assert list(map(len, actual)) == [n_components] * len(vectors)
    assert identity_error(df, model) < 1e-12


@pytest.mark.parametrize("kind", ["float", "double"])
def test_is_finite_rejects_vectors_with_any_invalid_element(spark, kind):
    invalid_values = [None, np.nan, np.inf, -np.inf]
    vectors = [
        [*[1.0] * i, value, *[-2.0] * (2 - i)]
        for value in invalid_values
        for i in range(3)
    ]
    rows = [(vector,) for vector in [*vectors, None, [], [None], [0.0, -1.0, 2.0]]]
    df = spark.createDataFrame(rows, f"v array<{kind}>")
    assert df.filter(is_finite(F.col("v"))).collect() == [([0.0, -1.0, 2.0],)]


@pytest.mark.parametrize("kind", ["float", "double", "decimal(12, 8)"])
def test_fit_and_whiten_apply_the_same_preprocessing(spark, kind):
    rows = np.round(normal(200, 5) * 256) / 256
    quantiser = Quantiser(steps=4, offset=10**9)
    df = embeddings(spark, [*rows.tolist(), None])
    df = df.withColumn("embedding", df.embedding.cast(f"array<{kind}>"))
    model = fit_whitening(df, prepare=quantiser)
    reference_model = fit_whitening(embeddings(spark, np.floor(4 * rows).tolist()))
    np.testing.assert_allclose(model.variances, reference_model.variances)

    actual = whiten(df, model).dropna(subset="whitened").toPandas()
    points = np.floor(4 * np.stack(actual.embedding).astype(float))
    expected = (points - reference_model.mean) @ reference_model.matrix
    np.testing.assert_allclose(np.stack(actual.whitened), expected, atol=1e-6)
    assert len(actual) == 200 and identity_error(df, model) < 1e-12


@pytest.mark.parametrize(
    "points",
    [
        [[3, -4], [5, 0], [5, 0]],
        [[2**61 + 1], [2**61], [2**61 - 7]],
        [[0], [3_037_000_499]],
        [[0], [3_037_000_500]],
        [[0], [2**32]],
        [[0, 0], [1, 1], [-(2**62), 2**62 - 1]],
    ],
    ids=["small", "far", "just fits", "just too large", "wraps to zero", "extreme"],
)
def test_squared_distances_are_exact_or_null_on_overflow(points):
    n = len(points)
    sums = [sum(column) for column in zip(*points)]
    exact = [
        sum((n * x - total) ** 2 for x, total in zip(point, sums)) for point in points
    ]
    actual = squared_distances(np.array(points), sums, n).to_pylist()
    assert actual == [distance if distance < 2**63 else None for distance in exact]
