"""Market factor estimation from the first principal component of daily returns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode, lit, size, transform

from minutebars.functions import kernels
from minutebars.functions.measures import clamp
from minutebars.operators.correlation import return_series
from minutebars.sources.scratch import materialize

# Convergence threshold for the eigenvector's residual norm, relative to its eigenvalue.
_RESIDUAL_TOLERANCE = 1e-5
_MAX_ITERATIONS = 500


def _multiply_gram_matrix(
    series: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``R'R basis`` for the tickers-by-days return matrix ``R``, summed over partitions."""
    broadcast_basis = series.sparkSession.sparkContext.broadcast(basis)

    def compute_partial_product(batches):
        total = np.zeros_like(broadcast_basis.value)
        for batch in batches:
            returns = np.nan_to_num(
                kernels.to_dense_matrix(batch["days"], batch["returns"], days)
            )
            total += returns.T @ (returns @ broadcast_basis.value)
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells = (
        series.select("days", "returns")
        .mapInArrow(compute_partial_product, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    broadcast_basis.unpersist()
    return cells.sort_by("cell")["value"].to_numpy().reshape(basis.shape)


def _leading_eigenvector(series: DataFrame, days: np.ndarray, width: int) -> np.ndarray:
    """Find the leading eigenvector of ``R'R`` by subspace iteration with ``width`` vectors.

    The first iteration is exact if there are at most ``width`` days.
    """
    initial_vectors = np.random.default_rng(0).standard_normal(
        (len(days), min(width, len(days)))
    )
    basis = np.linalg.qr(initial_vectors).Q
    for _ in range(_MAX_ITERATIONS):
        gram_product = _multiply_gram_matrix(series, days, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
        leading_vector = basis @ eigenvectors[:, -1]
        residual = gram_product @ eigenvectors[:, -1] - eigenvalues[-1] * leading_vector
        if np.linalg.norm(residual) <= _RESIDUAL_TOLERANCE * eigenvalues[-1]:
            return leading_vector
        basis = np.linalg.qr(gram_product).Q
    raise RuntimeError(
        f"no factor stands out after {_MAX_ITERATIONS} passes; try a greater width"
    )


def market_factor(
    bars: DataFrame, max_return: float = 0.1, width: int = 512
) -> DataFrame:
    """Compute each ticker's ``loading`` on the first principal component of daily returns.

    Returns are uncentered and clipped to +/- ``max_return`` so that stock splits do not dominate.
    Missing returns are treated as zero. The loadings have unit norm and a non-negative sum.

    The iteration works in the small day dimension and never collects per-ticker data: the driver
    only receives a days-by-``width`` matrix.
    """
    series = (
        return_series(bars)
        .filter(size("days") > 0)
        .withColumn(
            "returns", transform("returns", lambda r: clamp(r, -max_return, max_return))
        )
    )
    days = np.sort(series.select(explode("days")).distinct().toArrow()[0].to_numpy())
    factor = _leading_eigenvector(series, days, width) if len(days) else np.zeros(0)

    @arrow_udf("double")
    def compute_exposure(ticker_days, returns):
        return pa.array(
            np.nan_to_num(kernels.to_dense_matrix(ticker_days, returns, days)) @ factor
        )

    exposures = series.select(
        "ticker",
        size("days").cast("long").alias("return_days"),
        compute_exposure("days", "returns").alias("loading"),
    )
    exposures = materialize(exposures, "exposures")
    loading = col("loading")
    num_tickers, loading_sum, sum_of_squares = exposures.agg(
        count("*"), F.sum(loading), F.sum(loading * loading)
    ).first()
    if not sum_of_squares:
        # All returns are zero, so any loadings fit equally well. Use uniform loadings.
        return exposures.withColumn("loading", lit(max(num_tickers, 1) ** -0.5))
    return exposures.withColumn(
        "loading", loading / (sum_of_squares**0.5 * (-1 if loading_sum < 0 else 1))
    )
