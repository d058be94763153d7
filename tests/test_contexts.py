"""Tests for product embeddings trained on co-occurrence counts, using synthetic baskets."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.ml.feature import Word2Vec

from tillwise.learning import embedding
from tillwise.learning.contexts import build_cooccurrence_matrix, fit_skip_gram
from tillwise.learning.embedding import train_product_embeddings
from tillwise.operators import events
from tillwise.queries import get_all_queries

VECTOR_QUERIES = [
    "product_vectors",
    "category_table",
    "product_vector_columns",
    "similar_products",
]


def test_cooccurrence_matrix_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    vocabulary = [str(n) for n in range(30)]
    baskets = [
        rng.permutation(30)[:size].tolist() for size in (1, 2, 30, 9, 21, 22, 1, 5)
    ]
    expected = np.zeros((30, 30))
    for basket in baskets:
        for (i, word), (j, context_word) in permutations(enumerate(basket), 2):
            expected[word, context_word] += max(21 - abs(i - j), 0)
    rows = [([vocabulary[n] for n in basket],) for basket in baskets]
    sentences_df = spark.createDataFrame(rows, "words array<string>").coalesce(3)
    np.testing.assert_array_equal(
        build_cooccurrence_matrix(sentences_df, vocabulary, 20), expected
    )


def test_products_without_cooccurrences_get_nonzero_embeddings():
    vectors = fit_skip_gram(np.zeros((3, 3)), 100, seed=0)
    assert np.isfinite(vectors).all() and vectors.any(axis=1).all()


def test_large_input_uses_cooccurrence_counts_instead_of_word2vec(spark, monkeypatch):
    monkeypatch.setattr(Word2Vec, "fit", None)
    # Each basket contains five of the ten products in a single category.
    product_expr = "id div 5 % 6 * 10 + pmod(hash(id div 5) + id, 10) AS product"
    baskets_df = spark.range(500_000).selectExpr(
        "1 AS week", "id div 5 AS shopper", product_expr
    )
    embeddings = sorted(train_product_embeddings(baskets_df).collect())
    purchase_counts = sorted(baskets_df.groupBy("product").count().collect())
    assert [row[:2] for row in embeddings] == purchase_counts
    vectors = np.array([row.vector for row in embeddings])
    assert vectors.shape == (60, 100)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest_neighbors = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, :6]
    assert (nearest_neighbors // 10 == np.arange(60)[:, None] // 10).all()


@pytest.mark.parametrize("query", VECTOR_QUERIES)
def test_cooccurrence_based_query_covers_all_purchased_products(
    awkward, monkeypatch, query
):
    monkeypatch.setattr(Word2Vec, "fit", None)
    monkeypatch.setattr(embedding, "MIN_COUNTED_PURCHASES", 0)
    rows = get_all_queries()[query](awkward.spark, awkward.folder).collect()
    purchases = events.drop_null_keys(awkward.baskets).select("product").collect()
    assert {row.product for row in rows} == {row.product for row in purchases}
