"""Shared utilities for the text classifiers: bounded sampling, an optimizer, and scoring."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import Strings, iter_chunks, map_texts
from tillwise.llm.frames import row_key, text_or_empty

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at `max_rows` whole texts and `max_bytes` total."""

    max_rows: int = 20_000
    max_bytes: int = 32 * 2**20
    epochs: int = 8
    batch_rows: int = 16
    learning_rate: float = 0.01
    seed: int = 0

    def batches(self, n_rows: int) -> Iterator[np.ndarray]:
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            order = rng.permutation(n_rows)
            for start in range(0, n_rows, self.batch_rows):
                yield order[start : start + self.batch_rows]


@dataclass(frozen=True)
class TrainingSample:
    """Deduplicated labeled texts, in chunks, with each text's fraction of positive labels."""

    texts: list[Strings]
    targets: np.ndarray


def aggregate_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the mean label per `doc_id`, ignoring null IDs and labels other than 0 or 1."""
    typed_df = labels.select("doc_id", F.col("label").cast("double"))
    valid_df = typed_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_df.groupBy("doc_id").agg(F.avg("label").alias("label"))


def sample_training_data(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> TrainingSample:
    """Sample labeled texts in hash order, subject to the row and byte limits.

    Texts are deduplicated so that a large group of duplicates cannot dominate the sample. Sampling
    is independent of IDs and partitioning, and does not shuffle the text column.
    """
    sample_hash = F.xxhash64(F.lit(config.seed), text_or_empty()).alias("draw")
    size_bytes = F.octet_length(text_or_empty()).alias("size")
    candidates_df = (
        documents.select("doc_id", row_key().alias("row_key"), sample_hash, size_bytes)
        .join(aggregate_valid_labels(labels), "doc_id")
        .groupBy("draw", "size")
        .agg(F.min("row_key").alias("row_key"), F.avg("label").alias("target"))
        .orderBy("draw")
        .limit(config.max_rows)
    )
    selected, remaining_bytes = [], config.max_bytes
    for row in candidates_df.collect():
        if row.size <= remaining_bytes:
            selected.append((row.row_key, row.draw, row.target))
            remaining_bytes -= row.size

    keys_df = documents.sparkSession.createDataFrame(
        selected, "row_key long, draw long, target float"
    )
    texts_df = documents.select(row_key().alias("row_key"), "text").join(
        F.broadcast(keys_df), "row_key"
    )
    table = texts_df.dropDuplicates(["draw"]).select("draw", "target", "text").toArrow()
    table = table.sort_by("draw")
    return TrainingSample(
        [texts for _, texts in iter_chunks(table.to_batches())],
        table["target"].to_numpy(),
    )


def scored(df: DataFrame, log_odds_fn: Callable[[Strings], np.ndarray]) -> DataFrame:
    """Replace the last column, which holds the text, with a `score` between 0 and 1."""

    def score_chunk(texts: Strings) -> list[np.ndarray]:
        return [sigmoid(log_odds_fn(texts).astype(np.float64))]

    return map_texts(df, score_chunk, "score double")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def prior_log_odds(targets: np.ndarray) -> float:
    return float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))


class Adam:
    """Adam optimizer with decoupled weight decay (AdamW). Updates the weights in place."""

    def __init__(
        self, weights: Weights, learning_rate: float, weight_decay: float = 0.01
    ):
        self.weights = weights
        self.learning_rate = learning_rate
        self.decay = weight_decay
        self.means = {name: np.zeros_like(value) for name, value in weights.items()}
        self.squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self.steps = 0

    def step(self, gradients: Weights) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.001 * (gradient**2 - self.squares[name])
            corrected_mean = self.means[name] / (1 - 0.9**self.steps)
            corrected_rms = np.sqrt(self.squares[name] / (1 - 0.999**self.steps)) + 1e-8
            weight = self.weights[name]
            weight -= self.learning_rate * (
                corrected_mean / corrected_rms + self.decay * weight
            )
