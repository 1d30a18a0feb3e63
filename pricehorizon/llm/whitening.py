"""PCA whitening of embeddings, with components independent of partitioning, row order and rounding error.

Vectors are quantised to integers so that Spark can sum their products exactly. The components are then
derived from the exact characteristic polynomial of the scatter matrix. Executors output only a few
dimension-by-dimension matrices, regardless of the number of vectors.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehorizon.llm.documents import document_field, unnest_document
from pricehorizon.llm.exact_spectrum import leading_eigenpairs

# Integers are split into digits of this many bits so that sums of their products are exact in float64.
_DIGIT_BITS = 16
_ENTRIES_PER_BATCH = 1 << 20
_DECIMAL_TYPE = "decimal(38, 0)"
_DECIMAL_LIMIT = 10**38


@dataclass(frozen=True)
class Quantiser:
    """Quantises each vector entry c to the integer ``floor(scale * c) + offset``.

    A vector is valid if it has ``dimension`` entries, all non-null, finite and within 62 bits after scaling.
    """

    dimension: int
    scale: float = 64
    offset: int = 1_000_000

    def is_usable(self, vector: Column) -> Column:
        """Return whether the vector has the expected dimension and only valid entries."""
        return (F.size(vector) == self.dimension) & _has_usable_entries(
            vector, self.scale
        )

    def steps(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Quantise valid vectors into matrices of bounded size. The offset is omitted, since centring removes it."""
        batch_size = max(_ENTRIES_PER_BATCH // self.dimension, 1)
        for start in range(0, len(vectors), batch_size):
            entries = (
                vectors.slice(start, batch_size).flatten().to_numpy().astype(np.float64)
            )
            yield np.floor(self.scale * entries).astype(np.int64).reshape(
                -1, self.dimension
            )


def _has_usable_entries(vector: Column, scale: float) -> Column:
    """Check that all entries are non-null, finite and in range.

    Relies on Spark ordering NaN above every number, and on ``array_contains`` returning null if an entry is null.
    """
    entries = vector.cast("array<double>")
    limit = 2.0**62 / scale
    return (
        (F.array_max(entries) < limit)
        & (F.array_min(entries) > -limit)
        & ~F.array_contains(entries, limit)
    )


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: principal ``components`` (one per row) and their ``variances``.

    ``count`` and ``sums`` are the number and element-wise sums of the quantised training vectors.

    Vectors that are null, empty, not of the most common length, or contain a null or non-finite entry are
    dropped from both the fit and the output. Duplicate rows are counted separately. Tied variances get an
    arbitrary but deterministic orthonormal basis of their eigenspace. Zero-variance directions are excluded,
    so rank-deficient input can yield fewer components than requested, and empty input yields none.
    """

    grid: Quantiser
    count: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray
    vector_col: str = "embedding"

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        n_components: int = 32,
        vector_col: str = "embedding",
        **grid,
    ) -> "Whitening":
        """Fit on all valid vectors. Takes two passes over the data plus O(d^4) work for dimension d."""
        vectors = embeddings.select(F.col(vector_col).alias("vector"))
        candidates = vectors.where(
            _has_usable_entries(F.col("vector"), grid.get("scale", Quantiser.scale))
        )
        grid = Quantiser(
            candidates.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
            or 1,
            **grid,
        )
        gram = _exact_gram_matrix(vectors.where(grid.is_usable(F.col("vector"))), grid)
        count, sums = gram[-1, -1], gram[-1, :-1]
        scatter = count * gram[:-1, :-1] - np.outer(sums, sums)
        eigenvalues, eigenvectors = leading_eigenpairs(
            embeddings.sparkSession, scatter, n_components
        )
        count_squared = float(max(count, 1) ** 2)
        sums = sums + count * grid.offset
        return cls(
            grid,
            count,
            sums,
            scatter.trace() / count_squared,
            eigenvalues / count_squared,
            eigenvectors,
            vector_col,
        )

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, embeddings: DataFrame) -> DataFrame:
        """Return the valid rows with their ``whitened`` vector and exact ``deviation``, the sum of ``(n * x - S)^2``.

        The deviation is a 38-digit decimal and is null on overflow.
        """

        @F.arrow_udf(f"whitened array<double>, deviation {_DECIMAL_TYPE}")
        def whiten(vectors: pa.Array) -> pa.Array:
            return pa.concat_arrays(list(map(self._whiten, self.grid.steps(vectors))))

        vector = document_field(self.vector_col)
        valid_df = embeddings.select(F.struct("*").alias("document")).where(
            self.grid.is_usable(vector)
        )
        # Mark the UDF as non-deterministic so that a downstream filter on the result does not re-evaluate it.
        valid_df = valid_df.withColumn("result", whiten.asNondeterministic()(vector))
        return unnest_document(
            valid_df,
            {name: F.col("result")[name] for name in ("whitened", "deviation")},
        )

    def identity_error(self, embeddings: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity, or 0 if empty."""
        size = len(self.components) + 1

        def compute_partial_gram(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((size, size))
            for quantised in (
                quantised
                for batch in batches
                for quantised in self.grid.steps(batch["vector"])
            ):
                augmented = np.column_stack(
                    [self._project(quantised), np.ones(len(quantised))]
                )
                gram += augmented.T @ augmented
            yield pa.record_batch(
                {"place": np.arange(gram.size), "total": gram.ravel()}
            )

        vectors = embeddings.select(F.col(self.vector_col).alias("vector")).where(
            self.grid.is_usable(F.col("vector"))
        )
        partial_sums = vectors.mapInArrow(
            compute_partial_gram, "place long, total double"
        )
        gram = np.zeros((size, size))
        for index, total in partial_sums.groupBy("place").agg(F.sum("total")).collect():
            gram.flat[index] = total
        if not gram[-1, -1]:
            return 0.0
        moments = gram / gram[-1, -1]
        covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
        return float(np.abs(covariance - np.eye(size - 1)).max(initial=0.0))

    @property
    def _mean(self) -> tuple[np.ndarray, np.ndarray]:
        """Quantised mean as an integer quotient and a remainder modulo ``count``, so centring loses no precision."""
        count = max(self.count, 1)
        return (self.sums // count - self.grid.offset).astype(np.int64), (
            self.sums % count
        ).astype(np.int64)

    def _project(self, quantised: np.ndarray) -> np.ndarray:
        mean_floor, remainder = self._mean
        return ((quantised - mean_floor) - remainder / max(self.count, 1)) @ (
            self.components.T / np.sqrt(self.variances)
        )

    def _deviations(self, quantised: np.ndarray) -> np.ndarray:
        mean_floor, remainder = self._mean
        centred = quantised - mean_floor
        if (
            max(int(np.abs(centred).max()), self.count) ** 2 * self.grid.dimension
            >= 1 << 63
        ):
            centred = centred.astype(object)
            remainder = remainder.astype(object)
        squared_norms = (centred * centred).sum(axis=1).astype(object)
        cross_terms = (centred @ remainder).astype(object)
        return (
            self.count**2 * squared_norms
            - 2 * self.count * cross_terms
            + int(remainder @ remainder)
        )

    def _whiten(self, quantised: np.ndarray) -> pa.StructArray:
        offsets = np.arange(len(quantised) + 1, dtype=np.int32) * len(self.components)
        deviations = self._deviations(quantised)
        columns = {
            "whitened": pa.ListArray.from_arrays(
                offsets, self._project(quantised).ravel()
            ),
            "deviation": pa.array(
                np.where(deviations < _DECIMAL_LIMIT, deviations, None),
                pa.decimal128(38),
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _split_into_digits(integers: np.ndarray) -> list[np.ndarray]:
    """Split integers into float64 digits, least significant first. The last digit carries the sign."""
    digits = []
    while np.abs(integers).max() >> _DIGIT_BITS:
        digits.append((integers & ((1 << _DIGIT_BITS) - 1)).astype(np.float64))
        integers = integers >> _DIGIT_BITS
    return [*digits, integers.astype(np.float64)]


def _exact_gram_matrix(vectors: DataFrame, quantiser: Quantiser) -> np.ndarray:
    """Return the Gram matrix of the quantised vectors with a trailing column of ones, as exact Python integers."""
    upper_indices = np.triu_indices(quantiser.dimension + 1)

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for quantised in (
            quantised
            for batch in batches
            for quantised in quantiser.steps(batch["vector"])
        ):
            digits = _split_into_digits(
                np.column_stack([quantised, np.ones(len(quantised), np.int64)])
            )
            for left, right in product(range(len(digits)), repeat=2):
                totals[left, right] += (digits[left].T @ digits[right])[
                    upper_indices
                ].astype(np.int64)
        for powers, total in totals.items():
            indices = np.arange(len(total))
            yield pa.record_batch(
                {
                    "place": indices,
                    "power": np.full_like(indices, sum(powers)),
                    "total": total,
                }
            )

    partial_sums = vectors.mapInArrow(
        compute_partial_gram, "place long, power long, total long"
    )
    totals = np.zeros(len(upper_indices[0]), object)
    for index, power, total in (
        partial_sums.groupBy("place", "power")
        .agg(F.sum(F.col("total").cast(_DECIMAL_TYPE)))
        .collect()
    ):
        totals[index] += int(total) << (_DIGIT_BITS * power)
    gram = np.zeros((quantiser.dimension + 1, quantiser.dimension + 1), object)
    gram[upper_indices] = gram.T[upper_indices] = totals
    return gram
