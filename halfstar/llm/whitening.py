"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

1. Each task aggregates its vectors into a :class:`~halfstar.llm.spectra.Spectrum` using rank-one
   updates.
2. The spectra are merged with a tree reduction, also using rank-one updates.
3. A Rayleigh-Ritz step refines the leading eigenvectors: one more pass computes the covariance
   within their span, and they are rotated to diagonalise it.

Vectors are never shuffled. Each task holds one block of rows and one ``dimension x dimension``
matrix in memory.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.llm.corpus import expand_struct
from halfstar.llm.folding import Batches, fold
from halfstar.llm.spectra import EPSILON, Spectrum

BLOCK_VALUES = 1 << 21

# Oversample so that refinement can reorder components with similar eigenvalues near the cutoff.
_N_OVERSAMPLES = 8

Prepare = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening model fitted on ``n`` vectors.

    The columns of ``components`` are the leading unit eigenvectors of the covariance matrix.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    prepare: Prepare = np.asarray

    @property
    def dimension(self) -> int:
        return len(self.mean)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix to apply to mean-centred vectors."""
        return self.components / np.sqrt(self.variances)


def fit_whitening(
    df: DataFrame,
    n_components: int = 32,
    column: str = "embedding",
    prepare: Prepare = np.asarray,
) -> WhiteningModel:
    """Fit the top ``n_components`` principal components of the population covariance.

    ``prepare`` preprocesses each row of a matrix of vectors without changing its length, for
    example by quantising or normalising it. It is stored on the model and also applied when
    whitening.

    Null or empty vectors and those with a null or non-finite entry are skipped. The dimension is
    the most common vector length, with ties going to the largest, and vectors of any other length
    are skipped too. Rows are not deduplicated.

    Zero-variance directions cannot be whitened, so rank-deficient input yields fewer components,
    and empty input or identical vectors yield none. Signs are chosen so that each component's
    largest-magnitude entry is positive. Tied variances get an arbitrary orthonormal basis of their
    eigenspace.
    """
    if n_components < 1:
        raise ValueError("n_components must be at least 1")
    by_length = df.filter(is_finite(F.col(column))).groupBy(
        F.size(column).alias("length")
    )
    most_common = (
        by_length.agg(row_count().alias("n"))
        .agg(F.max(F.struct("n", "length")))
        .first()[0]
    )
    if most_common is None:
        return WhiteningModel(
            0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, prepare
        )
    vectors_df = _select_valid_vectors(df, column, most_common.length)
    (merged,) = fold(
        vectors_df, partial(_compute_partition_spectrum, prepare), _merged
    ).values()
    return _refine_components(
        vectors_df, prepare, Spectrum.from_array(merged), n_components
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` array column with one value per component, computed row by row.

    The result is null for vectors that :func:`fit_whitening` would have skipped.
    """
    vector = F.when(
        is_valid_vector(F.col(column), model.dimension), _as_float_array(df, column)
    )
    return expand_struct(df, F.struct(project_vector(model, vector).alias("whitened")))


def project_vector(model: WhiteningModel, vector: Column) -> Column:
    """Whiten ``vector``, which must be null or pass :func:`is_valid_vector` for the model."""

    @F.arrow_udf("array<double>")
    def project_udf(vectors: pa.Array) -> pa.Array:
        null_mask = vectors.is_null()
        valid_mask = ~null_mask.to_numpy(zero_copy_only=False)
        block = vectors.flatten().to_numpy().reshape(valid_mask.sum(), model.dimension)
        offsets = np.append(0, valid_mask.cumsum() * len(model.variances)).astype(
            np.int32
        )
        values = (model.prepare(block.astype(float)) - model.mean) @ model.matrix
        return pa.ListArray.from_arrays(offsets, values.ravel(), mask=null_mask)

    return project_udf(vector)


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    On the training data this is only rounding error; on other data it measures drift. Returns 0
    if there are no valid rows or no components.
    """
    vectors_df = _select_valid_vectors(df, column, model.dimension)
    n, _, covariance = _compute_moments(
        vectors_df, model.prepare, model.mean, model.matrix
    )
    return (
        float(np.abs(covariance - np.eye(len(covariance))).max(initial=0)) if n else 0.0
    )


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty and contains only finite values.

    Spark sorts NaN above infinity, and ``array_contains`` returns null if it finds no match in an
    array containing nulls. Unlike higher-order functions, these built-ins support code generation.
    """
    has_finite_max = F.array_max(vector).cast("double") < np.inf
    return has_finite_max & ~F.array_contains(vector.cast("array<double>"), -np.inf)


def is_valid_vector(vector: Column, dimension: int) -> Column:
    return (F.size(vector) == dimension) & is_finite(vector)


def _select_valid_vectors(df: DataFrame, column: str, dimension: int) -> DataFrame:
    vector = _as_float_array(df, column).alias("vector")
    return df.filter(is_valid_vector(F.col(column), dimension)).select(vector)


def _as_float_array(df: DataFrame, column: str) -> Column:
    """Cast to ``array<double>`` unless the column is ``array<float>``.

    Keeping single precision halves the data transferred. Tasks upcast it afterwards.
    """
    is_float32 = df.select(column).dtypes[0][1] == "array<float>"
    return F.col(column) if is_float32 else F.col(column).cast("array<double>")


def _iter_matrix_blocks(batches: Batches, prepare: Prepare) -> Iterator[np.ndarray]:
    """Yield a partition's vectors as matrices of about ``BLOCK_VALUES`` values each."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch["vector"].flatten().to_numpy().reshape(len(batch), -1))
        if sum(block.size for block in buffer) >= BLOCK_VALUES:
            yield prepare(np.vstack(buffer, dtype=float))
            buffer = []
    if buffer:
        yield prepare(np.vstack(buffer, dtype=float))


def _compute_partition_spectrum(
    prepare: Prepare, batches: Batches
) -> Iterator[tuple[int, np.ndarray]]:
    spectrum = None
    for block in _iter_matrix_blocks(batches, prepare):
        spectrum = (spectrum or Spectrum.empty(block.shape[1])).with_rows(block)
    if spectrum:
        yield 0, spectrum.to_array()


def _merged(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return Spectrum.from_array(left).merged(Spectrum.from_array(right)).to_array()


def _refine_components(
    vectors_df: DataFrame, prepare: Prepare, spectrum: Spectrum, n_components: int
) -> WhiteningModel:
    basis = spectrum.vectors[:, ::-1][:, : n_components + _N_OVERSAMPLES]
    n, offset, covariance = _compute_moments(vectors_df, prepare, spectrum.mean, basis)
    variances, rotation = (array[..., ::-1] for array in np.linalg.eigh(covariance))

    tolerance = len(basis) * EPSILON
    noise_floor = max(
        tolerance * variances[0], (tolerance * np.abs(spectrum.mean).max()) ** 2
    )
    selected = np.flatnonzero(variances[:n_components] > noise_floor)
    components = basis @ rotation[:, selected]
    components *= np.sign(components[np.abs(components).argmax(axis=0), selected])
    mean = spectrum.mean + basis @ offset
    total_variance = float(spectrum.values.sum() / n)
    return WhiteningModel(
        n, mean, components, variances[selected], total_variance, prepare
    )


def _compute_moments(
    vectors_df: DataFrame, prepare: Prepare, centre: np.ndarray, basis: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Compute the count, mean and covariance of ``(vector - centre) @ basis``."""

    def compute_block_moments(block: np.ndarray) -> np.ndarray:
        values = (block - centre) @ basis
        centred = values - (mean := values.mean(axis=0))
        return np.vstack(
            [np.full_like(mean, len(block)), mean, centred.T @ centred / len(block)]
        )

    def aggregate_partition(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        block_moments = map(
            compute_block_moments, _iter_matrix_blocks(batches, prepare)
        )
        for first in block_moments:
            yield 0, reduce(_merge_moments, block_moments, first)

    width = basis.shape[1]
    moments = fold(vectors_df, aggregate_partition, _merge_moments).get(
        0, np.zeros((width + 2, width))
    )
    return int(moments[0].max(initial=0)), moments[1], moments[2:]


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two groups, each stacked as a count row, mean row and covariance."""
    n, delta = left[0] + right[0], right[1] - left[1]
    weight = right[0] / n
    covariance = (1 - weight) * (
        left[2:] + weight * np.outer(delta, delta)
    ) + weight * right[2:]
    return np.vstack([n, left[1] + weight * delta, covariance])
