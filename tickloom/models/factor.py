"""The dominant common factor in returns: the top singular vector of the windows-by-symbols matrix.

The matrix is stored in coordinate format and the trial vectors as a table with one row per symbol, so matrix
multiplication is a join and a sum, and no symbols-by-symbols matrix is ever built. Only the vectors' small,
fixed-size Gram matrix is collected to the driver to choose the next trial vectors. The method is LOBPCG; see Knyazev,
"Toward the Optimal Preconditioned Eigensolver" (2001).
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.execution import RollingMaterializer, materialize
from tickloom.operators.bars import bar_returns
from tickloom.sources.archive import read_table

# Each iteration's subspace is spanned by the leading Ritz vectors, their residuals and the previous search directions.
_NUM_LEADING_FACTORS = 3
_SUBSPACE_WIDTH = 3 * _NUM_LEADING_FACTORS
_TRIAL_COLUMNS = [f"trial_{index}" for index in range(_SUBSPACE_WIDTH)]
_PRODUCT_COLUMNS = [f"image_{index}" for index in range(_SUBSPACE_WIDTH)]
_VECTOR_COLUMNS = _TRIAL_COLUMNS + _PRODUCT_COLUMNS
_MAX_STALLED_ITERATIONS = 3


def compute_factor_loadings(returns: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return each symbol's ``loading`` on the dominant unit-norm factor, and the share of returns it explains.

    Missing returns are treated as 0, and each symbol's returns are scaled to unit L2 norm. Symbols whose returns are
    all zero are excluded. ``tolerance`` bounds the estimated relative shortfall from the optimum. Raises
    ArithmeticError if rounding error prevents convergence to that tolerance.
    """
    norm = F.sqrt(
        F.sum(F.col("bar_return") ** 2).over(Window.partitionBy("stock_symbol"))
    )
    scaled = returns.select(
        "stock_symbol", "window_start", F.try_divide("bar_return", norm).alias("entry")
    )
    entries = materialize(scaled.where(F.col("entry").isNotNull()))
    # Stocks tend to move together, so equal weights are a good initial guess. The other vectors are pseudorandom.
    noise = [
        F.xxhash64("stock_symbol", F.lit(index)) / 2.0**63
        for index in range(1, _SUBSPACE_WIDTH)
    ]
    trials = (
        entries.select("stock_symbol")
        .distinct()
        .withColumns(dict(zip(_TRIAL_COLUMNS, [F.lit(1.0), *noise])))
    )
    previous_vectors = np.zeros((2 * _SUBSPACE_WIDTH, 0))
    best_eigenvalue = 0.0
    stalled_iterations = 0
    materializer = RollingMaterializer()
    while True:
        vectors = materializer(_with_matrix_products(entries, trials))
        inner_products = _compute_gram_matrix(
            vectors.withColumn("one", F.lit(1.0)), [*_VECTOR_COLUMNS, "one"]
        )
        if inner_products is None:
            return vectors.select("stock_symbol", "return_count").withColumns(
                {"loading": F.lit(0.0), "explained_share": F.lit(0.0)}
            )
        gram = inner_products[:-1, :-1]
        sums = inner_products[-1, :-1]
        num_symbols = inner_products[-1, -1]
        eigenvalues, coefficients = _compute_ritz_pairs(gram)
        ritz_vectors = np.vstack([coefficients, 0 * coefficients])
        residuals = np.vstack([-eigenvalues * coefficients, coefficients])
        eigengap = max(eigenvalues[-1] - eigenvalues[0], tolerance * eigenvalues[-1])
        if (
            residuals[:, -1] @ gram @ residuals[:, -1]
            <= tolerance * eigenvalues[-1] * eigengap
        ):
            break
        stalled_iterations = (
            0
            if eigenvalues[-1] > best_eigenvalue * (1 + 1e-14)
            else stalled_iterations + 1
        )
        if stalled_iterations == _MAX_STALLED_ITERATIONS:
            raise ArithmeticError(
                f"the factor has stopped improving before reaching a tolerance of {tolerance}"
            )
        best_eigenvalue = max(best_eigenvalue, eigenvalues[-1])
        search_directions = ritz_vectors - previous_vectors @ (
            previous_vectors.T @ gram @ ritz_vectors
        )
        next_basis = _orthonormalize(
            np.hstack([ritz_vectors, residuals / eigenvalues[-1], search_directions]),
            gram,
        )
        next_basis = np.pad(
            next_basis, ((0, 0), (0, _SUBSPACE_WIDTH - next_basis.shape[1]))
        )
        previous_vectors = np.pad(
            next_basis.T @ gram @ ritz_vectors, ((0, _SUBSPACE_WIDTH), (0, 0))
        )
        trials = vectors.select(
            "stock_symbol",
            *(
                _linear_combination(weights).alias(name)
                for name, weights in zip(_TRIAL_COLUMNS, next_basis.T)
            ),
        )
    top_vector = (
        ritz_vectors[:, -1] if sums @ ritz_vectors[:, -1] >= 0 else -ritz_vectors[:, -1]
    )
    share = F.lit(float(eigenvalues[-1] / num_symbols))
    return vectors.select(
        "stock_symbol",
        "return_count",
        _linear_combination(top_vector).alias("loading"),
        share.alias("explained_share"),
    )


def _with_matrix_products(entries: DataFrame, trials: DataFrame) -> DataFrame:
    """Add the product ``A.T @ A @ v`` for each trial vector ``v``, where ``A`` is the matrix in ``entries``."""

    def build_weighted_sums(columns: Sequence[str]) -> list[Column]:
        return [
            F.sum(F.col("entry") * F.col(column)).alias(name)
            for column, name in zip(columns, _PRODUCT_COLUMNS)
        ]

    per_window = (
        entries.join(trials, "stock_symbol")
        .groupBy("window_start")
        .agg(*build_weighted_sums(_TRIAL_COLUMNS))
    )
    return (
        entries.join(per_window, "window_start")
        .groupBy("stock_symbol")
        .agg(F.count("*").alias("return_count"), *build_weighted_sums(_PRODUCT_COLUMNS))
        .join(trials, "stock_symbol")
    )


def _compute_gram_matrix(
    vectors: DataFrame, columns: Sequence[str]
) -> np.ndarray | None:
    """Return the pairwise inner products of the given columns, or None if there are no rows."""
    rows = (
        vectors.select(
            F.posexplode(F.array(*columns)).alias("index", "value"), *columns
        )
        .groupBy("index")
        .agg(*(F.sum(F.col("value") * F.col(name)) for name in columns))
        .collect()
    )
    return np.array(sorted(rows))[:, 1:] if rows else None


def _orthonormalize(coefficients: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Return the coefficients of an orthonormal basis spanning the given linear combinations of the stored vectors."""
    squared_norms = np.einsum("ij,ik,kj->j", coefficients, gram, coefficients)
    coefficients = coefficients[:, squared_norms > 1e-14] / np.sqrt(
        squared_norms[squared_norms > 1e-14]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(coefficients.T @ gram @ coefficients)
    is_independent = eigenvalues > 1e-8 * eigenvalues[-1]
    return (
        coefficients
        @ eigenvectors[:, is_independent]
        / np.sqrt(eigenvalues[is_independent])
    )


def _compute_ritz_pairs(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading Ritz values in ascending order, and their Ritz vectors as trial vector coefficients."""
    basis = _orthonormalize(
        np.eye(_SUBSPACE_WIDTH), gram[:_SUBSPACE_WIDTH, :_SUBSPACE_WIDTH]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ gram[:_SUBSPACE_WIDTH, _SUBSPACE_WIDTH:] @ basis
    )
    return (
        eigenvalues[-_NUM_LEADING_FACTORS:],
        basis @ eigenvectors[:, -_NUM_LEADING_FACTORS:],
    )


def _linear_combination(weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"{weight:.17e} * {name}" for weight, name in zip(weights, _VECTOR_COLUMNS)
        )
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's loading on the dominant common factor in 5-minute returns."""
    return compute_factor_loadings(bar_returns(read_table(spark, data_dir, "ticks")))
