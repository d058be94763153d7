"""Product affinity, embedding and clustering queries based on basket data."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.learning.clustering import cluster, filter_valid_vectors
from tillwise.learning.coding import vector_element_exprs
from tillwise.learning.embedding import train_product_embeddings
from tillwise.operators import affinity, events
from tillwise.plans.assortment import learn_product_categories
from tillwise.sources.inputs import Inputs
from tillwise.sources.scratch import materialize
from tillwise.sources.stored import Workspace


def co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basket co-occurrence count and lift for each product pair."""
    return affinity.compute_co_purchases(
        events.purchases(Inputs(spark, data_dir).baskets)
    )


def product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a co-purchase embedding for every purchased product."""
    return train_product_embeddings(Inputs(spark, data_dir).baskets)


def product_vector_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand product embeddings into one column per dimension, as used by the purchase model."""
    columns = [
        f"{element_expr} AS {name}"
        for name, element_expr in vector_element_exprs().items()
    ]
    return product_vectors(spark, data_dir).selectExpr("product", *columns)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's five nearest neighbours in the embedding space."""
    return affinity.find_nearest_products(materialize(product_vectors(spark, data_dir)))


def category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a category to every purchased product by clustering the embeddings."""
    _, categories = learn_product_categories(
        Inputs(spark, data_dir), Workspace.temporary(spark)
    )
    return categories


def cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster precomputed embeddings into categories, for a catalogue of any size."""
    embeddings = Inputs(spark, data_dir).read("embeddings", thorough=True)
    return cluster(
        filter_valid_vectors(embeddings.withColumnRenamed("embedding", "vector")),
        "vec_id",
    )
