"""Eigendecomposition of a positive semi-definite integer matrix via its exact characteristic polynomial.

The polynomial is computed modulo many primes by Hessenberg reduction and reconstructed with the Chinese
remainder theorem. Its roots are all real, so Descartes' rule of signs gives the exact number above any point,
and bisection isolates each root to arbitrary precision. Inverse iteration then finds the eigenvectors.
Each prime and each root can be processed independently, so Spark runs them in parallel.
"""

import decimal
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Decimal
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Row, SparkSession

from pricehorizon.runtime import create_small_dataframe

# Root precision in significant bits. Roots that are equal at this precision are treated as one repeated root.
ROOT_BITS = 160
_GUARD_DIGITS = 30
_ITERATIONS = 3


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the coefficients of ``det(xI - matrix)``, highest degree first, for a matrix of Python integers."""
    # The absolute values of the coefficients sum to det(I + matrix), which is bounded by Hadamard's inequality.
    primes = _select_primes(
        len(matrix),
        product_above=2 * math.prod(1 + entry for entry in matrix.diagonal()),
    )

    def compute_residues(prime: int) -> dict:
        return {
            "residues": _characteristic_polynomial_mod(
                (matrix % prime).astype(np.int64), prime
            )
        }

    coefficients, modulus = np.zeros(len(matrix) + 1, object), 1
    for prime, residues in _map_on_executors(
        spark, primes, compute_residues, "residues array<long>"
    ):
        coefficients += modulus * (
            (np.array(residues, object) - coefficients)
            * pow(modulus, -1, prime)
            % prime
        )
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in coefficients]


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` positive eigenvalues, largest first, and their orthonormal eigenvectors as rows."""
    polynomial = characteristic_polynomial(spark, matrix)
    while polynomial[-1] == 0:
        polynomial.pop()

    def compute_eigenpair(rank: int) -> dict:
        numerator, bits, n_larger = isolate_root(polynomial, rank)
        precision = _GUARD_DIGITS + math.ceil(
            (matrix.trace().bit_length() + bits) * math.log10(2)
        )
        with decimal.localcontext(prec=precision):
            root = numerator / Decimal(2) ** bits
            return {
                "value": float(root),
                "vector": _null_vector(matrix, root, rank - n_larger),
            }

    ranks = range(1, min(count, len(polynomial) - 1) + 1)
    eigenpairs = _map_on_executors(
        spark, ranks, compute_eigenpair, "value double, vector array<double>"
    )
    vectors = np.array([row.vector for row in eigenpairs]).reshape(
        len(eigenpairs), len(matrix)
    )
    return np.array([row.value for row in eigenpairs]), vectors


def isolate_root(polynomial: Sequence[int], rank: int) -> tuple[int, int, int]:
    """Return the ``rank``-th largest root as ``numerator / 2**bits`` and the number of distinguishably larger roots.

    All roots must be positive and are counted with multiplicity. The root lies in ``(low, low + 1]``, in units
    that halve at each bisection step. Once it is the only root in the interval, a sign test selects the half.
    """
    low, bits = 0, -abs(polynomial[1]).bit_length()
    n_above_low, n_larger = len(polynomial) - 1, 0
    while low.bit_length() < ROOT_BITS:
        mid, bits = 2 * low + 1, bits + 1
        scaled = [
            value << (max(bits, 0) * power) for power, value in enumerate(polynomial)
        ]
        point = mid << max(-bits, 0)
        if n_above_low - n_larger > 1:
            n_above = _count_roots_above(scaled, point)
        else:
            n_above = n_larger + (
                _synthetic_divide(scaled, point)[-1] * (-1) ** n_larger < 0
            )
        low, n_above_low, n_larger = (
            (mid, n_above, n_larger)
            if n_above >= rank
            else (mid - 1, n_above_low, n_above)
        )
    return low + 1, bits, n_larger


def _map_on_executors(
    spark: SparkSession, keys: Sequence[int], func: Callable[[int], dict], schema: str
) -> list[Row]:
    """Apply ``func`` to each key on the executors and collect the keys with their result columns, sorted by key."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key in (key for batch in batches for key in batch["key"].to_pylist()):
            yield pa.RecordBatch.from_pylist([{"key": key} | func(key)])

    return sorted(
        create_small_dataframe(spark, zip(keys), "key long")
        .mapInArrow(map_batches, f"key long, {schema}")
        .collect()
    )


def _select_primes(size: int, product_above: int) -> list[int]:
    """Select enough of the largest primes for which a dot product of ``size`` residues fits in 63 bits."""
    candidate = math.isqrt((1 << 63) // (size + 2))
    divisors = np.arange(2, math.isqrt(candidate) + 1)
    primes = []
    product = 1
    while product <= product_above:
        if np.all(candidate % divisors):
            primes.append(candidate)
            product *= candidate
        candidate -= 1
    return primes


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce the matrix in place to upper Hessenberg form using similarity transforms modulo ``prime``."""
    for column in range(len(matrix) - 2):
        row = column + 1
        nonzero_rows = row + np.flatnonzero(matrix[row:, column])
        if not len(nonzero_rows):
            continue
        matrix[[row, nonzero_rows[0]]] = matrix[[nonzero_rows[0], row]]
        matrix[:, [row, nonzero_rows[0]]] = matrix[:, [nonzero_rows[0], row]]
        factors = (
            matrix[row + 1 :, column] * pow(int(matrix[row, column]), -1, prime) % prime
        )
        matrix[row + 1 :, column:] = (
            matrix[row + 1 :, column:] - np.outer(factors, matrix[row, column:])
        ) % prime
        matrix[:, row] = (matrix[:, row] + matrix[:, row + 1 :] @ factors) % prime
    return matrix


def _characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo ``prime`` by the Hessenberg recurrence on leading minors."""
    hessenberg = _reduce_to_hessenberg(matrix, prime)
    size = len(matrix)
    minors = np.zeros((size + 1, size + 1), np.int64)
    subdiag_products = np.ones(size, np.int64)
    minors[0, 0] = 1
    for k in range(size):
        subdiag_products[:k] = subdiag_products[:k] * hessenberg[k, k - 1] % prime
        weights = hessenberg[: k + 1, k] * subdiag_products[: k + 1] % prime
        minors[k + 1] = (np.roll(minors[k], 1) - weights @ minors[: k + 1]) % prime
    return minors[size, ::-1]


def _synthetic_divide(polynomial: Sequence[int], point: int) -> list[int]:
    """Divide by ``x - point`` using Horner's method; return the quotient coefficients, then the value at ``point``."""
    return list(
        accumulate(polynomial, lambda acc, coefficient: acc * point + coefficient)
    )


def _count_roots_above(polynomial: Sequence[int], point: int) -> int:
    """Count the roots above ``point`` from the sign changes in the Taylor coefficients at that point."""
    signs = []
    while polynomial:
        *polynomial, remainder = _synthetic_divide(polynomial, point)
        signs += [remainder > 0] if remainder else []
    return sum(left != right for left, right in pairwise(signs))


def _null_vector(matrix: np.ndarray, root: Decimal, n: int) -> np.ndarray:
    """Return the ``n``-th orthonormal null vector of ``matrix - root * I``, with its largest-magnitude entry positive.

    The initial vectors use fixed seeds, so all tasks for a repeated root build the same basis.
    """
    shift = root * (1 + Decimal(2) ** -ROOT_BITS)
    lu, permutation = _lu_factorise(matrix - np.eye(len(matrix), dtype=object) * shift)
    basis = []
    for seed in range(n):
        vector = np.array(
            list(map(Decimal, np.random.default_rng(seed).standard_normal(len(matrix))))
        )
        for _ in range(_ITERATIONS):
            vector = _lu_solve(lu, vector[permutation])
            for basis_vector in basis:
                vector = vector - basis_vector * (basis_vector @ vector)
            vector = vector / (vector @ vector).sqrt()
        basis.append(vector)
    eigenvector = basis[-1].astype(float)
    return eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])


def _lu_factorise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorise in place with partial pivoting; return the packed LU factors and the row permutation."""
    permutation = np.arange(len(matrix))
    for step in range(len(matrix) - 1):
        pivot = step + np.abs(matrix[step:, step]).argmax()
        trailing = slice(step + 1, None)
        for array in (matrix, permutation):
            array[[step, pivot]] = array[[pivot, step]]
        matrix[trailing, step] /= matrix[step, step]
        matrix[trailing, trailing] -= np.outer(
            matrix[trailing, step], matrix[step, trailing]
        )
    return matrix, permutation


def _lu_solve(lu: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for row in range(1, len(vector)):
        vector[row] -= lu[row, :row] @ vector[:row]
    for row in reversed(range(len(vector))):
        vector[row] /= lu[row, row]
        vector[:row] -= lu[:row, row] * vector[row]
    return vector
