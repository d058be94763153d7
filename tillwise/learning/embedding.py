"""Skip-gram product embeddings learned from co-purchases, treating each basket as a sentence."""

from math import ceil

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.config import SEED
from tillwise.learning.contexts import build_cooccurrence_matrix, fit_skip_gram
from tillwise.operators import events
from tillwise.sources.scratch import materialize

VECTOR_SIZE = 100
CONTEXT_SIZE = 20

SCHEMA = "product long, n_baskets long, vector array<double>"

# Number of Word2Vec training epochs, regardless of the number of baskets.
PASSES = 5

# Each partition trains its own copy of the embeddings, and the copies are averaged. The partition
# count depends only on the data, so the result is independent of cluster size.
MIN_TASKS = 8
MIN_TASK_PURCHASES = 5_000
MAX_TASK_PURCHASES = 10_000_000

# At or above this many purchases, pairs repeat often enough to train from co-occurrence counts.
# The driver then holds a dense product-by-product matrix, which limits the catalogue size.
MIN_COUNTED_PURCHASES = 500_000
MAX_COUNTED_PRODUCTS = 2_000


def train_product_embeddings(
    baskets: DataFrame, shoppers: DataFrame | None = None, seed: int = SEED
) -> DataFrame:
    """Train embeddings and return `product`, `n_baskets` and `vector` for each purchased product.

    Products are not filtered by frequency. If `shoppers` is given, only their baskets are used.
    MLlib counts a product's baskets in 32 bits; raises `RuntimeError` if overflow drops a product.
    """
    spark = baskets.sparkSession
    sentences = materialize(_baskets_to_sentences(baskets, shoppers, seed))
    counts = sentences.select(F.explode("words").alias("word")).groupBy("word").count()
    n_products, n_purchases = counts.agg(F.count("*"), F.sum("count")).first()
    if not n_products:
        return spark.createDataFrame([], SCHEMA)

    if n_purchases >= MIN_COUNTED_PURCHASES and n_products <= MAX_COUNTED_PRODUCTS:
        return _train_from_cooccurrences(sentences, dict(counts.collect()), seed)

    n_partitions = min(MIN_TASKS, n_purchases // MIN_TASK_PURCHASES)
    n_partitions = max(n_partitions, ceil(n_purchases / MAX_TASK_PURCHASES))
    word2vec = Word2Vec(
        inputCol="words",
        vectorSize=VECTOR_SIZE,
        windowSize=CONTEXT_SIZE,
        minCount=1,
        maxSentenceLength=n_products,
        maxIter=PASSES,
        numPartitions=n_partitions,
        seed=seed,
    )
    sorted_sentences = sentences.repartition(n_partitions, "lot").sortWithinPartitions(
        "lot"
    )
    vectors = word2vec.fit(sorted_sentences).getVectors()
    if (n_vectors := vectors.count()) != n_products:
        raise RuntimeError(f"only {n_vectors} of {n_products} products got a vector")
    return counts.join(vectors, "word").select(
        F.col("word").cast("long").alias("product"),
        F.col("count").alias("n_baskets"),
        vector_to_array("vector").alias("vector"),
    )


def _train_from_cooccurrences(
    sentences: DataFrame, counts: dict[str, int], seed: int
) -> DataFrame:
    words = sorted(counts)
    vectors = fit_skip_gram(
        build_cooccurrence_matrix(sentences, words, CONTEXT_SIZE), VECTOR_SIZE, seed
    )
    rows = [
        (int(word), counts[word], vector)
        for word, vector in zip(words, vectors.tolist())
    ]
    return sentences.sparkSession.createDataFrame(rows, SCHEMA)


def _baskets_to_sentences(
    baskets: DataFrame, shoppers: DataFrame | None, seed: int
) -> DataFrame:
    """Order each basket's products by a seeded hash, so adjacent ids don't appear related."""
    products = F.collect_set("product").alias("products")
    basket_products = (
        events.drop_null_keys(baskets).groupBy("week", "shopper").agg(products)
    )
    if shoppers is not None:
        basket_products = basket_products.join(shoppers, "shopper", "left_semi")
    hashed_products = F.transform(
        "products",
        lambda product: F.struct(
            F.xxhash64(F.lit(seed), "week", "shopper", product).alias("lot"),
            product.alias("id"),
        ),
    )
    words = F.sort_array(hashed_products)["id"].cast("array<string>").alias("words")
    return basket_products.select(
        F.xxhash64(F.lit(seed), "week", "shopper").alias("lot"), words
    )
