"""A quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

A document is a bag of passages. Each passage is encoded, gated attention pools the encodings into a
weighted mean, and a logistic output layer scores the result. Only documents are labelled, so the
attention learns which passages matter without passage-level labels. The network is trained in NumPy
on a bounded sample, and scoring is a single pass over all rows with no shuffle.
"""

from string import ascii_lowercase, ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillwise.llm import fitting
from tillwise.llm.batches import (
    GOLDEN,
    NOT_BLANK,
    Strings,
    map_texts,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)
from tillwise.llm.fitting import Adam, TrainingSample, TrainingConfig, Weights, sigmoid

PASSAGE_WORDS = 64
ENCODING, ATTENTION = 32, 16

# Categorical word features. A passage is represented by the count of each feature value.
FEATURE_CARDINALITIES = {
    "first_byte": 40,
    "last_byte": 40,
    "length": 16,
    "repetition": 4,
    "hash": 128,
}
N_FEATURES = sum(FEATURE_CARDINALITIES.values())


def score_quality(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return `doc_id`, `score`, `n_passages`, `key_passage` and `key_weight` for each input row.

    `labels` has `doc_id` and `label`, where 1 means good quality. The score depends only on the text.
    Passages are runs of `PASSAGE_WORDS` words; `key_passage` is the zero-based index of the one with
    the highest attention weight. A text with no words counts as one empty passage. If there are no
    labels, all scores are 0.5.
    """
    network = AttentionNetwork.fit(
        fitting.sample_training_data(documents, labels, training), training
    )

    def score_batch(texts: Strings) -> list:
        counts, bag_sizes = describe_passages(texts)
        state = network.forward(counts, bag_sizes)
        bags = np.split(state.attention, lengths_to_offsets(bag_sizes)[1:-1])
        key_passages = [bag.argmax() for bag in bags]
        key_weights = [bag.max() for bag in bags]
        return [
            sigmoid(state.log_odds).round(12),
            bag_sizes,
            key_passages,
            np.round(key_weights, 12),
        ]

    score_schema = "score double, n_passages long, key_passage long, key_weight double"
    return map_texts(documents.select("doc_id", "text"), score_batch, score_schema)


def describe_passages(texts: Strings) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature count matrix (one row per passage) and the number of passages per text."""
    words, word_offsets = texts.words(NOT_BLANK)
    n_words = np.diff(word_offsets)
    bag_sizes = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    passage_ids = (
        np.repeat(lengths_to_offsets(bag_sizes)[:-1], n_words)
        + concat_ranges(0, n_words) // PASSAGE_WORDS
    )

    byte_classes = np.frombuffer(texts.data.translate(BYTE_CLASSES), np.uint8)
    hashes = words.hashes()
    word_features = {
        "first_byte": byte_classes[words.starts],
        "last_byte": byte_classes[words.starts + words.lengths - 1],
        "length": np.minimum(words.lengths, FEATURE_CARDINALITIES["length"]) - 1,
        "repetition": _repetition_flags(hashes, n_words),
        "hash": (hashes % np.uint64(FEATURE_CARDINALITIES["hash"])).astype(np.int64),
    }
    counts = [
        np.bincount(
            passage_ids * n + word_features[feature], minlength=bag_sizes.sum() * n
        ).reshape(-1, n)
        for feature, n in FEATURE_CARDINALITIES.items()
    ]
    return np.hstack(counts, dtype=np.uint8, casting="unsafe"), bag_sizes


def _classify_byte(byte: int) -> int:
    """Return a byte's class ID: one each for lowercase, uppercase, digits and every punctuation mark."""
    classes = [ascii_lowercase, ascii_uppercase, digits, *punctuation]
    matches = (
        class_id for class_id, chars in enumerate(classes, 2) if chr(byte) in chars
    )
    return next(matches, int(byte > 127))


BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _repetition_flags(hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Flag each word: 1 if it equals the previous word, plus 2 if it ends a trigram repeated in its text."""
    positions = concat_ranges(0, n_words)
    repeats_previous = (positions > 0) & (hashes == np.roll(hashes, 1))
    text_salts = np.repeat(
        splitmix64(np.arange(len(n_words), dtype=np.uint64)), n_words
    )
    trigram_hashes = (
        (np.roll(hashes, 2) * GOLDEN + np.roll(hashes, 1)) * GOLDEN
        + hashes
        + text_salts
    )
    ends_trigram = positions >= 2
    _, inverse, counts = np.unique(
        trigram_hashes[ends_trigram], return_inverse=True, return_counts=True
    )
    flags = repeats_previous.astype(np.int64)
    flags[ends_trigram] += 2 * (counts[inverse] > 1)
    return flags


class _ForwardState(NamedTuple):
    features: np.ndarray
    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    bags: np.ndarray
    log_odds: np.ndarray


class AttentionNetwork:
    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.weights: Weights = {
            "encoder": rng.normal(0, 0.1, (N_FEATURES, ENCODING)),
            "encoder_bias": np.zeros(ENCODING),
            "content": rng.normal(0, ENCODING**-0.5, (ENCODING, ATTENTION)),
            "gate": rng.normal(0, ENCODING**-0.5, (ENCODING, ATTENTION)),
            "attention": rng.normal(0, 0.1, ATTENTION),
            "output": np.zeros(ENCODING),
            "output_bias": np.zeros(1),
        }

    @classmethod
    def fit(
        cls, sample: TrainingSample, training: TrainingConfig
    ) -> "AttentionNetwork":
        network = cls(training.seed)
        network.weights["output_bias"][:] = fitting.prior_log_odds(sample.targets)
        bags = []
        for counts, bag_sizes in map(describe_passages, sample.texts):
            bags += np.split(counts, lengths_to_offsets(bag_sizes)[1:-1])
        optimiser = Adam(network.weights, training.learning_rate)
        for batch in training.batches(len(bags)):
            counts = np.concatenate([bags[row] for row in batch])
            bag_sizes = np.array([len(bags[row]) for row in batch])
            optimiser.step(network.gradients(counts, bag_sizes, sample.targets[batch]))
        return network

    def forward(self, counts: np.ndarray, bag_sizes: np.ndarray) -> _ForwardState:
        """Run the forward pass over consecutive bags of `bag_sizes` passages."""
        weights = self.weights
        bag_starts = lengths_to_offsets(bag_sizes)[:-1]
        features = np.sqrt(counts / PASSAGE_WORDS)
        encodings = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encodings @ weights["content"])
        gate = sigmoid(encodings @ weights["gate"])
        attn_logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            attn_logits
            - np.repeat(np.maximum.reduceat(attn_logits, bag_starts), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, bag_starts), bag_sizes)
        bags = np.add.reduceat(attention[:, None] * encodings, bag_starts)
        log_odds = bags @ weights["output"] + weights["output_bias"]
        return _ForwardState(
            features, encodings, content, gate, attention, bags, log_odds
        )

    def gradients(
        self, counts: np.ndarray, bag_sizes: np.ndarray, targets: np.ndarray
    ) -> Weights:
        """Return the gradient of the log-loss, summed over bags, with respect to each weight."""
        weights = self.weights
        features, encodings, content, gate, attention, bags, log_odds = self.forward(
            counts, bag_sizes
        )
        errors = sigmoid(log_odds) - targets
        weighted_errors = np.repeat(errors, bag_sizes) * attention
        grad_attn_logits = weighted_errors * (
            (encodings - np.repeat(bags, bag_sizes, axis=0)) @ weights["output"]
        )
        grad_gated = np.outer(grad_attn_logits, weights["attention"])
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encodings = np.outer(weighted_errors, weights["output"])
        grad_encodings += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_preactivation = grad_encodings * (1 - encodings**2)
        return {
            "encoder": features.T @ grad_preactivation,
            "encoder_bias": grad_preactivation.sum(axis=0),
            "content": encodings.T @ grad_content,
            "gate": encodings.T @ grad_gate,
            "attention": grad_attn_logits @ (content * gate),
            "output": errors @ bags,
            "output_bias": errors.sum(keepdims=True),
        }
