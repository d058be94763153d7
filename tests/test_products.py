from math import inf, nan
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.feature import Word2Vec

from tests.checks import assert_same_rows, run_sql, session_settings
from tests.tables import write_tables
from tillwise.learning.clustering import cluster
from tillwise.learning.embedding import train_product_embeddings
from tillwise.operators import affinity, events
from tillwise.queries import products, products_sql

VECTOR_SCHEMA = "product long, vector array<double>"


def test_blockwise_co_purchases_match_sql(awkward):
    pairs_df = affinity.compute_co_purchases(
        events.purchases(awkward.baskets), block_products=3
    )
    assert_same_rows(pairs_df, run_sql(awkward.folder, products_sql.CO_PURCHASE_PAIRS))


@pytest.mark.parametrize("block_products", [7, 1000])
def test_nearest_products_match_brute_force(spark, block_products):
    vectors = np.random.default_rng(0).normal(size=(40, 6))
    vectors[7] = 0
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    actual = sorted(
        affinity.find_nearest_products(vectors_df, 5, block_products).collect()
    )

    def cosine(a, b):
        return a @ b / (np.linalg.norm(a) * np.linalg.norm(b) or 1)

    expected = [
        pair
        for i, vector in enumerate(vectors)
        for pair in sorted(
            (-cosine(vector, vectors[j]), j) for j in range(40) if j != i
        )[:5]
    ]
    assert [row.neighbour for row in actual] == [neighbour for _, neighbour in expected]
    assert [-row.similarity for row in actual] == pytest.approx(
        [value for value, _ in expected]
    )


def test_every_purchased_product_has_an_embedding(spark, awkward_dir):
    embeddings = products.product_vectors(spark, awkward_dir).toArrow()
    counts_sql = """
        SELECT product, count(DISTINCT (week, shopper)) AS n_baskets FROM baskets
        WHERE week + shopper + product IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        embeddings.drop_columns("vector"), run_sql(awkward_dir, counts_sql)
    )
    vectors = np.array(embeddings["vector"].to_pylist())
    assert (
        vectors.shape[1] == 100
        and np.isfinite(vectors).all()
        and vectors.any(axis=1).all()
    )


def test_embeddings_can_be_trained_on_a_shopper_subset(awkward):
    vectors_df = train_product_embeddings(
        awkward.baskets, awkward.shoppers.filter("shopper = 4")
    )
    assert [(row.product, row.n_baskets) for row in vectors_df.collect()] == [(777, 2)]


@pytest.mark.parametrize(
    ("n_purchases", "tasks"), [(100, 1), (20_000, 4), (400_000, 8)]
)
def test_word2vec_uses_fixed_iterations_scales_partitions_and_raises_on_missing_product(
    spark, monkeypatch, n_purchases, tasks
):
    def fit_with_missing_product(word2vec, _):
        assert (word2vec.getMaxIter(), word2vec.getNumPartitions()) == (5, tasks)
        return SimpleNamespace(getVectors=lambda: spark.range(9))

    monkeypatch.setattr(Word2Vec, "fit", fit_with_missing_product)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    baskets = spark.range(n_purchases).selectExpr(
        "1 week", "id div 10 shopper", "id % 10 product"
    )
    with pytest.raises(RuntimeError, match="only 9 of 10 products"):
        train_product_embeddings(baskets)


def test_empty_baskets_return_no_neighbours_or_categories(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    assert products.similar_products(spark, data_dir).count() == 0
    assert products.category_table(spark, data_dir).count() == 0


def test_learned_neighbours_and_categories_have_high_lift(spark, medium_dir):
    pairs = run_sql(medium_dir, products_sql.CO_PURCHASE_PAIRS).to_pylist()
    lift = {(pair["product_a"], pair["product_b"]): pair["lift"] for pair in pairs}
    mean_lift = np.mean(list(lift.values()))

    nearest = products.similar_products(spark, medium_dir).collect()
    neighbour_lifts = [
        lift.get(tuple(sorted((row.product, row.neighbour))), 0) for row in nearest
    ]
    assert np.mean(neighbour_lifts) > 2 * mean_lift

    category = dict(
        products.category_table(spark, medium_dir).drop("squared_distance").collect()
    )
    assert set(category.values()) == set(range(25))
    assert (
        np.mean([lift[a, b] for a, b in lift if category[a] == category[b]])
        > 2 * mean_lift
    )


def test_clustering_converges_and_is_deterministic(spark, small_dir):
    actual = products.cluster_vectors(spark, small_dir).toArrow().sort_by("vec_id")
    source = run_sql(small_dir, "SELECT embedding FROM embeddings ORDER BY vec_id")
    vectors = np.array(source["embedding"].to_pylist())
    categories = actual["category"].to_numpy()
    centroids = np.array(
        [vectors[categories == category].mean(axis=0) for category in range(25)]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_array_equal(distances.argmin(axis=1), categories)
    np.testing.assert_allclose(
        actual["squared_distance"], distances.min(axis=1), atol=1e-9
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(products.cluster_vectors(spark, small_dir), actual)


def test_invalid_vectors_are_dropped(spark, tmp_path):
    invalid = [
        None,
        [],
        [1.0, None],
        [nan, 1.0],
        [1.0, -inf],
        [1.0],
        [nan],
        [inf],
        [None],
    ]
    # Dimensions 2 and 3 are equally common, so the tie goes to the smaller one.
    vectors = [[0.0, 1.0], [0.0, 1.0], [5.0, 1.0], *[[1.0, 2.0, 3.0]] * 3, *invalid]
    data_dir = write_tables(tmp_path, embeddings=list(enumerate(vectors)))
    actual = products.cluster_vectors(spark, data_dir).orderBy("vec_id").collect()
    assert [row.vec_id for row in actual] == [0, 1, 2]
    assert actual[0].category == actual[1].category != actual[2].category


def test_all_categories_are_used_when_k_means_finds_fewer_clusters(spark):
    # Relative to the outliers, 0 and 1e-200 are too close to both be sampled as centroids.
    points = [0.0] * 200 + [1e-200, 1e9, 2e9]
    df = spark.createDataFrame(
        [(n, [point]) for n, point in enumerate(points)], VECTOR_SCHEMA
    )
    cluster_sizes = cluster(df, "product", k=4).groupBy("category").count().collect()
    assert sorted(row["count"] for row in cluster_sizes) == [1, 1, 1, 200]
    assert sorted(row.category for row in cluster_sizes) == [0, 1, 2, 3]
