"""Segment investors by the topics of their support tickets."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.numbers import added, one_if
from deskmart.functions.topics import ALL_CATEGORIES
from deskmart.learning.common import save_model
from deskmart.models.catalog import ModelCatalog
from deskmart.operators.joins import with_group_aggregates
from deskmart.session import run_together
from deskmart.storage.scratch import materialize

# With fewer tickets, an investor's topic distribution is mostly noise.
MIN_TICKETS = 3
# k-means converges to a local optimum, so keep the best of this many runs.
_NUM_RESTARTS = 4


def learned_investor_segments(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    num_segments: int = 4,
) -> DataFrame:
    """Cluster investors by topic category shares and return each one's segment and distance to its centroid."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    shares = (
        F.avg(one_if(F.col("topic_category") == category)).alias(category)
        for category in ALL_CATEGORIES
    )
    investors = materialize(
        models.investor_tickets()
        .groupBy("investor_id")
        .agg(F.count("*").alias("tickets"), *shares)
        .where(F.col("tickets") >= MIN_TICKETS)
    )
    features = array_to_vector(F.array(*ALL_CATEGORIES))
    # Most investors have few tickets, so feature vectors repeat. Cluster the distinct ones, weighted by count.
    training = materialize(investors.groupBy(*ALL_CATEGORIES).count()).withColumn(
        "features", features
    )
    if training.count() < 2:
        assigned = investors.withColumn("segment", F.lit(0))
    else:
        estimators = (
            KMeans(
                k=num_segments,
                seed=seed,
                weightCol="count",
                predictionCol="segment",
                tol=1e-3,
            )
            for seed in range(_NUM_RESTARTS)
        )
        fitted_models = run_together(
            spark, *(partial(estimator.fit, training) for estimator in estimators)
        )
        model = min(fitted_models, key=lambda candidate: candidate.summary.trainingCost)
        save_model(models.warehouse, "investor_segments", model)
        assigned = model.transform(investors.withColumn("features", features))

    with_centroids = with_group_aggregates(
        assigned,
        ["segment"],
        **{f"mean_{name}": F.avg(name) for name in ALL_CATEGORIES},
    )
    distance = F.sqrt(
        added(F.pow(F.col(name) - F.col(f"mean_{name}"), 2) for name in ALL_CATEGORIES)
    )
    return with_centroids.select(
        "investor_id", "tickets", "segment", distance.alias("distance")
    )
