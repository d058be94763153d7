"""Product affinity: basket co-occurrence and nearest neighbours by embedding similarity.

Both are matrix multiplications. Spark partitions the product-by-product matrix into tiles of
bounded size and tasks compute them with NumPy, which avoids emitting a row per pair and basket.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.layout import broadcast_if_small
from tillwise.operators.tasks import register_pickle_by_value
from tillwise.sources.scratch import materialize

register_pickle_by_value(__name__)

# Mean number of products along one side of a tile.
PRODUCTS_PER_BLOCK = 1_024

# Ensures enough tiles to parallelise the neighbour search even for a small catalogue.
MIN_BLOCKS = 4

# Baskets per matrix multiplication. Together with the tile size, this bounds task memory.
BASKETS_PER_STEP = 8_192

CANDIDATE_SCHEMA = "product long, neighbour long, similarity double"


def compute_co_purchases(
    purchases: DataFrame, block_products: int = PRODUCTS_PER_BLOCK
) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of products that share a basket."""
    items_df = materialize(purchases.select("week", "shopper", "product"))
    product_counts = broadcast_if_small(items_df.groupBy("product").count())
    n_blocks = ceil(product_counts.count() / block_products)
    basket_blocks = items_df.groupBy(
        "week", "shopper", _product_block_id(n_blocks)
    ).agg(F.collect_list("product").alias("products"))
    pair_counts = (
        _explode_basket_tiles(basket_blocks, n_blocks)
        .mapInArrow(_count_pairs, "product_a long, product_b long, together long")
        .groupBy("product_a", "product_b")
        .agg(F.sum("together").alias("together"))
    )
    n_baskets = items_df.select(F.count_distinct("week", "shopper")).scalar()
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (
        pair_counts.join(product_counts.toDF("product_a", "baskets_a"), "product_a")
        .join(product_counts.toDF("product_b", "baskets_b"), "product_b")
        .select("product_a", "product_b", "together", "baskets_a", "baskets_b")
        .withColumn("lift", F.col("together").cast("double") * n_baskets / expected)
    )


def find_nearest_products(
    vectors: DataFrame, n: int = 5, block_products: int = PRODUCTS_PER_BLOCK
) -> DataFrame:
    """Return each product's `n` nearest neighbours by cosine similarity of `vector`.

    Ties are broken by lowest id. The search is exact: each tile emits its top `n` candidates per
    product, and the global top `n` are selected from those.
    """
    n_blocks = max(ceil(vectors.count() / block_products), MIN_BLOCKS)
    blocked_df = vectors.select("product", "vector", _product_block_id(n_blocks))
    partner_blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    tile_key = [F.least("block", "partner"), F.greatest("block", "partner")]
    candidates_df = (
        blocked_df.withColumn("partner", partner_blocks)
        .groupBy(*tile_key)
        .applyInPandas(lambda pdf: _find_tile_neighbours(pdf, n), CANDIDATE_SCHEMA)
    )
    rank_window = Window.partitionBy("product").orderBy(
        F.desc("similarity"), "neighbour"
    )
    ranked_df = candidates_df.withColumn("place", F.row_number().over(rank_window))
    return ranked_df.where(F.col("place") <= n).select(
        "product", "place", "neighbour", "similarity"
    )


def _product_block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("product"), F.lit(max(n_blocks, 1))).alias("block")


def _explode_basket_tiles(basket_blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Return one row per basket and tile it contributes to, sorted by tile within partitions."""
    if n_blocks <= 1:
        return basket_blocks.selectExpr(
            "block", "products", "block AS partner", "products AS others"
        )
    right_df = basket_blocks.toDF("week", "shopper", "partner", "others")
    tiles_df = basket_blocks.join(right_df, ["week", "shopper"]).where(
        F.col("block") <= F.col("partner")
    )
    return tiles_df.drop("week", "shopper").sortWithinPartitions("block", "partner")


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = np.column_stack([batch["block"], batch["partner"]])
        tile_starts = np.flatnonzero((tiles[1:] != tiles[:-1]).any(axis=1)) + 1
        bounds = sorted(
            {*tile_starts, *range(0, batch.num_rows, BASKETS_PER_STEP), batch.num_rows}
        )
        for start, end in zip(bounds, bounds[1:]):
            left_ids, left = _build_incidence_matrix(batch["products"][start:end])
            right_ids, right = _build_incidence_matrix(batch["others"][start:end])
            counts = left.T @ right
            if tiles[start, 0] == tiles[start, 1]:
                counts = np.triu(counts, 1)
            rows, columns = np.nonzero(counts)
            a, b = left_ids[rows], right_ids[columns]
            arrays = [
                np.minimum(a, b),
                np.maximum(a, b),
                counts[rows, columns].astype(np.int64),
            ]
            yield pa.record_batch(arrays, names=["product_a", "product_b", "together"])


def _build_incidence_matrix(baskets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct product ids and a binary basket-by-product incidence matrix."""
    ids, columns = np.unique(baskets.flatten().to_numpy(), return_inverse=True)
    rows = np.repeat(np.arange(len(baskets)), pc.list_value_length(baskets).to_numpy())
    matrix = np.zeros((len(baskets), len(ids)), np.float32)
    matrix[rows, columns] = 1
    return ids, matrix


def _find_tile_neighbours(tile: pd.DataFrame, n: int) -> pd.DataFrame:
    """Return the `n` nearest neighbours in the partner block for each product in a tile."""
    tile = tile.sort_values("product")
    ids = tile["product"].to_numpy()
    vectors = np.stack(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit_vectors = vectors / np.where(norms > 0, norms, 1)

    # Mirror the upper triangle so that similarities are exactly symmetric.
    upper = np.triu(np.clip(unit_vectors @ unit_vectors.T, -1, 1), 1)
    eligible = tile["partner"].to_numpy()[:, None] == tile["block"].to_numpy()
    np.fill_diagonal(eligible, False)
    similarity = np.where(eligible, upper + upper.T, -np.inf)

    top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, :n]
    candidates = pd.DataFrame(
        {
            "product": np.repeat(ids, top_indices.shape[1]),
            "neighbour": ids[top_indices].ravel(),
            "similarity": np.take_along_axis(similarity, top_indices, axis=1).ravel(),
        }
    )
    return candidates[np.isfinite(candidates["similarity"])]
