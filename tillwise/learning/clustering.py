"""Grouping vectors into categories with k-means."""

from math import ceil, inf

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.config import N_CATEGORIES, SEED
from tillwise.operators.layout import cached
from tillwise.sources.scratch import materialize

MAX_ITERATIONS = 300

# Centres that move less than this have settled: what is left is rounding noise.
CONVERGENCE_TOLERANCE = 1e-12

# The partitioning depends on the data alone, so that a seed gives one grouping on any cluster.
MIN_TASKS = 4
VECTORS_PER_TASK = 100_000


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """The rows whose `vector` is wholly finite and has the most common, then shortest, length."""
    is_finite = F.forall("vector", lambda number: F.abs(number) < inf)
    finite = rows.filter(is_finite & (F.size("vector") > 0))
    lengths = finite.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.select(F.max_by("length", F.struct("count", -F.col("length"))))
    return finite.filter(F.size("vector") == usual.scalar())


def cluster(
    rows: DataFrame, key: str, k: int = N_CATEGORIES, seed: int = SEED
) -> DataFrame:
    """The unique `key`, its `category` from 0, and its `squared_distance` to the category's mean.

    Equal vectors share a category, and all `k` are in use if there are that many distinct vectors.
    """
    points = materialize(rows.select(key, F.col("vector").cast("array<double>")))
    points = points.withColumn("features", array_to_vector("vector"))
    n_points = points.count()
    if not n_points:
        return points.select(
            key, F.lit(0).alias("category"), F.lit(0.0).alias("squared_distance")
        )

    tasks = max(ceil(n_points / VECTORS_PER_TASK), MIN_TASKS)
    # MLlib's other solver, 'block', fails if there are fewer than k distinct vectors.
    k_means = KMeans(
        k=k,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
        solver="row",
        predictionCol="category",
    )
    with cached(points.repartition(tasks, key).sortWithinPartitions(key)) as in_order:
        model = k_means.fit(in_order)
    assigned = model.transform(points)
    used = {row.category for row in assigned.select("category").distinct().collect()}
    for category in sorted(set(range(k)) - used):
        outlier = _find_farthest_vector(assigned)
        if outlier is None:
            break
        moved = F.when(F.col("vector") == F.lit(outlier), category).otherwise(
            F.col("category")
        )
        assigned = assigned.withColumn("category", moved)
    return _with_centroid_distance(assigned).select(key, "category", "squared_distance")


def _with_centroid_distance(assigned: DataFrame) -> DataFrame:
    mean = vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    # There is one mean per category, so never more than k.
    means = F.broadcast(assigned.groupBy("category").agg(mean))
    squares = F.zip_with(
        "vector", "mean", lambda own, centre: (own - centre) * (own - centre)
    )
    distance = F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)
    return assigned.join(means, "category").withColumn("squared_distance", distance)


def _find_farthest_vector(assigned: DataFrame) -> list[float] | None:
    """The vector farthest from its mean, among the categories that have another to keep."""
    is_mixed = (F.min("vector") != F.max("vector")).alias("is_mixed")
    mixed = assigned.groupBy("category").agg(is_mixed).filter("is_mixed")
    movable = _with_centroid_distance(assigned).join(F.broadcast(mixed), "category")
    worst = movable.orderBy(F.desc("squared_distance"), "vector").first()
    return worst.vector if worst else None
