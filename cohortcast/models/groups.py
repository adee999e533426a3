"""Segment buyers by clustering rather than by predefined rules.

`buyers` has one row per buyer with `rev_1m` and `rev_3m`.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.workspace import checkpoint

SEED = 1


def cluster_buyers_by_value(buyers: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Assign each buyer a `cluster_no` using k-means on log-transformed early and later spending.

    Clusters are numbered from 1 in ascending order of spending. Buyers with equal revenues are
    fitted as one weighted point; fixed prices mean there are far fewer points than buyers.
    """
    later_revenue = F.greatest(F.col("rev_3m") - F.col("rev_1m"), F.lit(0))
    point = F.array(F.log1p("rev_1m"), F.log1p(later_revenue))
    buyers = checkpoint(
        buyers.select("user_id", "rev_1m", "rev_3m", point.alias("point"))
    )
    points = checkpoint(buyers.groupBy("point").count().sortWithinPartitions("point"))

    centroids = [np.array(row.point) for row in points.take(n_clusters + 1)]
    if len(centroids) > n_clusters:
        kmeans = KMeans(
            k=n_clusters, weightCol="count", maxIter=100, tol=1e-3, seed=SEED
        )
        vectors = points.withColumn("features", array_to_vector("point"))
        centroids = kmeans.fit(vectors).clusterCenters()
    distances = F.array(
        *[
            F.hypot(F.col("point")[0] - float(early), F.col("point")[1] - float(late))
            for early, late in sorted(
                centroids, key=lambda centroid: (centroid.sum(), centroid[0])
            )
        ]
    ).cast("array<double>")
    nearest_cluster = F.array_position(distances, F.array_min(distances)).cast("int")
    return buyers.withColumn("cluster_no", nearest_cluster).drop("point")
