"""Integer quantisation of embeddings, so sums and distances are exact under any partitioning."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The difference of two integers with magnitudes below this still fits in int64.
_OVERFLOW_THRESHOLD = 2.0**62


@dataclass(frozen=True)
class Quantiser:
    """Quantises each element ``x`` to ``floor(steps * x) + offset`` in double precision."""

    steps: int
    offset: int = 0

    def __call__(self, block: np.ndarray) -> np.ndarray:
        return np.floor(block * self.steps) + self.offset

    def covers(self, vector: Column) -> Column:
        """Check that every element can be quantised without integer overflow."""
        max_abs = F.greatest(F.array_max(vector), -F.array_min(vector)).cast("double")
        return max_abs * self.steps < _OVERFLOW_THRESHOLD

    def deviation(self, df: DataFrame, n: int, vector_col: str = "embedding") -> Column:
        """Return the squared distance between ``n`` times a quantised vector and the sum of all ``n``.

        The vectors in ``df`` must be finite, have equal length and pass :meth:`covers`. The
        distance is exact, or null if it or a sum overflows int64. The offset cancels out.
        """
        quantised = F.floor(F.col("col").cast("double") * self.steps)
        sums_df = (
            df.select(F.posexplode(vector_col)).groupBy("pos").agg(F.try_sum(quantised))
        )
        sums = [total for _, total in sorted(sums_df.collect())]
        if not sums or None in sums:
            return F.lit(None).cast("long")

        @F.arrow_udf("long")
        def squared_distance_udf(vectors: pa.Array) -> pa.Array:
            block = vectors.flatten().to_numpy().reshape(-1, len(sums)).astype(float)
            return squared_distances(
                np.floor(block * self.steps).astype(np.int64), sums, n
            )

        return squared_distance_udf(vector_col)


def squared_distances(points: np.ndarray, sums: list[int], n: int) -> pa.Array:
    """Compute ``sum((n * point - sums) ** 2)`` for each row, or null on int64 overflow.

    Wraparound arithmetic is exact whenever the result fits. A floating-point estimate detects
    results far above the limit; near the limit, a negative integer result indicates overflow.
    """
    floor_mean, remainder = np.divmod(np.array(sums, np.int64), n)
    centred = points - floor_mean
    diffs = centred * n - remainder, centred * float(n) - remainder
    exact, estimate = (np.einsum("ij,ij->i", diff, diff) for diff in diffs)
    return pa.array(exact, mask=(estimate > 1.5 * 2**63) | (exact < 0))
