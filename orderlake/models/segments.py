"""Customer segmentation on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from orderlake.analytics.customers import customer_rfm_metrics
from orderlake.sources.dataset import StarSchema
from orderlake.sources.scratch import materialize
from orderlake.sources.table import save_result

FEATURE_COLUMNS = ("recency_days", "total_orders", "total_revenue")


def customer_clusters(
    star: StarSchema, as_of: date, folder: str, clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster buyers with k-means, numbering the clusters from 1 by descending mean revenue.

    Features are log-transformed and standardised. Two tables are written under ``folder``:
    ``clusters`` holds each cluster's size and centroid, with the scaling parameters needed to
    assign a new customer, and ``members`` holds the returned assignments.
    """
    rfm = materialize(customer_rfm_metrics(star.orders, star.customers, as_of))
    log_features = [log1p(greatest(name, lit(0))) for name in FEATURE_COLUMNS]
    customer_count, means, stddevs = rfm.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    scaled = [
        (x - mean) / (stddev or 1.0)
        for x, mean, stddev in zip(log_features, means, stddevs)
    ]
    features = rfm.withColumn("point", array_to_vector(array(*scaled)))
    if customer_count == 0:
        return rfm.withColumn("cluster_no", lit(1))

    kmeans = KMeans(featuresCol="point", k=clusters, seed=seed, maxIter=50, tol=0.01)
    predictions = kmeans.fit(features).transform(features)
    revenues = predictions.groupBy("prediction").agg(
        avg("total_revenue").alias("revenue")
    )
    ranking = [
        row.prediction
        for row in sorted(revenues.collect(), key=lambda row: -row.revenue)
    ]
    cluster_no = array_position(lit(ranking), col("prediction")).cast("int")
    assignments = predictions.withColumn("cluster_no", cluster_no)

    centroids = assignments.groupBy("cluster_no").agg(
        count("*").alias("customers"),
        array(*map(avg, scaled)).alias("centre"),
        lit(list(FEATURE_COLUMNS)).alias("measures"),
        lit(means).alias("log_means"),
        lit(stddevs).alias("log_stddevs"),
    )
    save_result(centroids, folder, "clusters")
    return save_result(
        assignments.select(*rfm.columns, "cluster_no"), folder, "members"
    )
