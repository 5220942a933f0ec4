"""Customer segmentation with k-means, as an alternative to rule-based segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, count, expr, lit

from tillwise.operators.rfm import VALUE_COLUMNS, complete_rfm_values

# Training features are clipped to this many standard deviations. Otherwise an outlier such as a
# shared point-of-sale account can form its own cluster.
_TRAINING_RANGE = 4


def cluster_customers(tx: DataFrame, num_clusters: int = 5, seed: int = 0) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) values and ``cluster``.

    The values are heavy-tailed, so they are log-transformed and standardised before clustering.
    Clusters are numbered in descending order of spending.
    """
    rfm = complete_rfm_values(tx).select("customer", *VALUE_COLUMNS)
    log_exprs = [_log_transform_sql(name) for name in VALUE_COLUMNS]
    stats = rfm.selectExpr(
        *[
            f"array(avg({x}), stddev_pop({x}) * int(min({x}) < max({x})))"
            for x in log_exprs
        ]
    ).first()
    if not any(std for _, std in stats):
        # KMeans fails unless there are at least two distinct points.
        return rfm.withColumn("cluster", lit(0))
    z_scores = [
        f"(({x} - {mean!r}D) / {std or 1.0!r}D)"
        for x, (mean, std) in zip(log_exprs, stats)
    ]

    clipped = [
        expr(f"least(greatest({x}, -{_TRAINING_RANGE}), {_TRAINING_RANGE})")
        for x in z_scores
    ]
    training = rfm.select(array_to_vector(array(*clipped)).alias("features"))
    model = KMeans(k=num_clusters, seed=seed, maxIter=40, tol=0.01).fit(training)
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), key=lambda c: -c[-1]
    )
    return rfm.withColumn("cluster", _nearest_centroid(z_scores, centroids))


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and centroid in the original units (days, purchases, currency)."""
    centroid = [
        expr(f"expm1(avg({_log_transform_sql(name)})) AS {name}")
        for name in VALUE_COLUMNS
    ]
    profiles = clustered.groupBy("cluster").agg(
        count("*").alias("customers"), *centroid
    )
    return profiles.orderBy("cluster")


def _log_transform_sql(column: str) -> str:
    return f"log1p(greatest({column}, 0))"


def _nearest_centroid(features: list[str], centroids: list[list[float]]) -> Column:
    """Return the index of the centroid nearest to ``features``, given as SQL expressions."""
    distance_exprs = [
        " + ".join(f"pow({x} - {c!r}D, 2)" for x, c in zip(features, centroid))
        for centroid in centroids
    ]
    distances = array(*map(expr, distance_exprs))
    return (array_position(distances, array_min(distances)) - 1).cast("int")
