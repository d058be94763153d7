"""Hyperparameters for the gradient-boosted trees, and helpers for the saved parameter sets."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for training the purchase model.

    Attributes:
        learning_rate: Weight of each tree after the first.
        max_depth: Maximum tree depth.
        min_leaf_rows: Minimum number of rows per leaf.
        row_fraction: Fraction of rows sampled for each tree.
        feature_fraction: Fraction of features considered at each split.
        max_rounds: Maximum number of boosting rounds (trees).
        param_set: ID of the saved parameter set these settings were loaded from, if any.
    """

    learning_rate: float = 0.2
    max_depth: int = 3
    min_leaf_rows: int = 20
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    max_rounds: int = 100
    param_set: int | None = None

    @classmethod
    def from_row(cls, row: Row) -> "TreeSettings":
        return cls(
            **{
                field.name: row[field.name]
                for field in fields(cls)
                if field.name in row
            }
        )


def load_saved_settings(param_sets_df: DataFrame) -> list[TreeSettings]:
    """Collect all saved parameter sets, ordered by ID. Each needs a model fit, so there are few."""
    return [
        TreeSettings.from_row(row)
        for row in param_sets_df.orderBy("param_set").collect()
    ]


def get_latest_param_set(param_sets_df: DataFrame) -> DataFrame:
    """Return the active parameter set: the most recently saved, with ties broken by highest ID."""
    return param_sets_df.orderBy(F.desc("saved_at"), F.desc("param_set")).limit(1)
