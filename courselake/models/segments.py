"""Cluster students by enrollment count, attempt count and total spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.analytics.students import student_summary
from courselake.cleaning.tables import Silver
from courselake.storage.scratch import materialize_with_metrics

_FEATURES = ("enrollments", "attempts", "total_spent")


def segment_students(
    silver: Silver,
    num_segments: int = 5,
    seed: int = 42,
    max_runs: int = 10,
    max_iterations: int = 200,
) -> DataFrame:
    """Assign each student to a segment using k-means on log-transformed, standardised features.

    Many students have identical features, so the model is fitted on distinct points weighted by
    count. Each run stops at convergence or after ``max_iterations``. Fitting is retried until no
    cluster is empty, and ``RuntimeError`` is raised if all ``max_runs`` runs fail.
    """
    students, stddevs = materialize_with_metrics(
        student_summary(silver).select(
            "student_id", *(F.log1p(name).alias(name) for name in _FEATURES)
        ),
        **{name: F.stddev_pop(name) for name in _FEATURES},
    )
    # Mean centring does not affect distances, so only scaling is needed.
    feature_vector = array_to_vector(
        F.array(*(F.col(name) / (stddevs[name] or 1) for name in _FEATURES))
    )
    weighted_points, metrics = materialize_with_metrics(
        students.groupBy(*_FEATURES).count(), distinct=F.count("*")
    )
    num_segments = min(num_segments, metrics["distinct"])
    if num_segments < 2:
        return students.select("student_id", F.lit(0).alias("segment"))

    kmeans = KMeans(
        k=num_segments, weightCol="count", predictionCol="segment", tol=1e-3
    )
    kmeans.setMaxIter(max_iterations)
    for run in range(max_runs):
        # A run can leave a cluster empty; retries initialise centroids from random distinct points.
        kmeans.setParams(seed=seed + run, initMode="random" if run else "k-means||")
        model = kmeans.fit(weighted_points.withColumn("features", feature_vector))
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            break
    else:
        raise RuntimeError(
            f"Each of {max_runs} starts left one of the {num_segments} segments empty"
        )
    return model.transform(students.withColumn("features", feature_vector)).select(
        "student_id", "segment"
    )
