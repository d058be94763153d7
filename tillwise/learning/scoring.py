"""Batch inference with gradient-boosted trees, reading only the features the trees use."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillwise.learning.binned import (
    BinnedRows,
    Block,
    by_feature,
    local_vectors,
    product_places,
)
from tillwise.learning.boosting import Rule, leaf_values
from tillwise.learning.coding import VECTOR_FEATURES, FeatureCoding
from tillwise.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# A leaf is its contribution to the log-odds. A split is (feature, threshold, left, right), where
# values <= threshold go left.
Tree = float | tuple[str, float, "Tree", "Tree"]


def score_rows(
    df: DataFrame,
    keep_cols: Sequence[str],
    trees: Sequence[Tree],
    encoder: FeatureCoding,
) -> DataFrame:
    """Return `keep_cols`, which must include `product`, and the purchase probability `score`."""
    used_features = {name for tree in trees for name in iter_tree_features(tree)}
    products, vectors = local_vectors(encoder)
    embedding_features = {
        name: values
        for name, values in zip(VECTOR_FEATURES, vectors)
        if name in used_features
    }
    row_features = sorted(used_features - embedding_features.keys())

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            table = pa.Table.from_batches([batch])
            product_idx = product_places(table["product"], products)
            columns = [
                *by_feature(table),
                *[values[product_idx] for values in embedding_features.values()],
            ]
            # Treat NaN as greater than every threshold, matching MLlib.
            features = dict(
                zip(
                    [*row_features, *embedding_features],
                    [np.fmin(col, np.inf) for col in columns],
                )
            )
            log_odds = np.zeros(len(batch))
            for values in leaf_values(trees, features.get):
                log_odds += values
            yield batch.select(keep_cols).append_column(
                "score", pa.array(1 / (1 + np.exp(-log_odds)))
            )

    encoded_df = encoder.listed(df, row_features, *keep_cols)
    schema = StructType([encoded_df.schema[name] for name in keep_cols]).add(
        "score", "double"
    )
    return encoded_df.mapInArrow(score_partition, schema)


def binned_loss_curve(
    binned_rows: BinnedRows, trees: Sequence[Tree], features: Sequence[str]
) -> list[float]:
    """Return the mean log loss after each tree. The trees must have been fit on the same bins."""
    blocks = binned_rows.compact.blocks
    bins = binned_rows.compact.bins

    def to_binned_tree(tree: Tree) -> Rule:
        if not isinstance(tree, tuple):
            return tree
        name, threshold, left, right = tree
        feature_idx = features.index(name)
        split_bin = int(np.searchsorted(bins.points[feature_idx], threshold))
        return feature_idx, split_bin, to_binned_tree(left), to_binned_tree(right)

    binned_trees = [to_binned_tree(tree) for tree in trees]

    def compute_count_and_losses(block: Block) -> np.ndarray:
        get_column = cache(partial(bins.of, block))
        labels = block["label"]
        log_odds = np.zeros(len(labels))
        block_totals = [len(labels)]
        for values in leaf_values(binned_trees, get_column):
            log_odds += values
            block_totals.append(np.logaddexp(0, -labels * log_odds).sum())
        return np.array(block_totals)

    totals = blocks.map(compute_count_and_losses).treeReduce(np.add)
    return (totals[1:] / totals[0]).tolist()


def iter_tree_features(tree: Tree) -> Iterator[str]:
    if isinstance(tree, tuple):
        feature, _, left, right = tree
        yield feature
        yield from iter_tree_features(left)
        yield from iter_tree_features(right)
