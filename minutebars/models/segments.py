"""Clustering of tickers by price, volume and activity."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_distinct, lit, log, stddev_pop

from minutebars.functions.filters import has_ticker_and_valid_date, all_positive
from minutebars.session import run_concurrently
from minutebars.sources.scratch import materialize

_FEATURE_COLUMNS = ["avg_close", "avg_volume", "bars_per_day"]

# K-means initialization depends on partitioning, so use a fixed count regardless of input size.
_PARTITIONS = 8

# A log feature with a standard deviation below this is constant up to rounding error.
_CONSTANT_TOLERANCE = 1e-12


def cluster_tickers(bars: DataFrame, segments: int = 4, restarts: int = 4) -> DataFrame:
    """Return each ticker's features and k-means ``segment``, numbered by ascending price.

    Features are log-transformed and standardized. The best of several seeded runs is kept, and the
    input is first partitioned and sorted by ticker so that results are reproducible.
    """
    tickers = (
        bars.filter(has_ticker_and_valid_date() & all_positive("closeprice", "volume"))
        .groupBy("ticker")
        .agg(
            avg("closeprice").alias("avg_close"),
            avg("volume").alias("avg_volume"),
            (F.count("*") / count_distinct("datetrans")).alias("bars_per_day"),
        )
    )
    tickers = materialize(tickers, "ticker-figures")
    log_features = [log(name) for name in _FEATURE_COLUMNS]
    count, means, stddevs = tickers.agg(
        F.count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if not count or max(stddevs) <= _CONSTANT_TOLERANCE:
        return tickers.withColumn("segment", lit(0))

    scaled_features = [
        (value - mean) / stddev if stddev > _CONSTANT_TOLERANCE else lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]
    points = (
        tickers.repartition(_PARTITIONS, "ticker")
        .sortWithinPartitions("ticker")
        .withColumn("features", array_to_vector(array(*scaled_features)))
    )
    params = {"k": segments, "maxIter": 100, "tol": 1e-3, "solver": "row"}
    estimators = [KMeans(seed=seed, **params) for seed in range(restarts)]
    models = run_concurrently(
        bars.sparkSession, [partial(kmeans.fit, points) for kmeans in estimators]
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / count, 9)
    )

    centers = [tuple(center) for center in best_model.clusterCenters()]
    segment_ids = array(*[lit(sorted(centers).index(center)) for center in centers])
    return best_model.transform(points).select(
        *tickers.columns, segment_ids[col("prediction")].alias("segment")
    )
