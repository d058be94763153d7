"""Skip-gram embeddings trained from co-occurrence counts.

The skip-gram likelihood depends on the baskets only through product co-occurrence counts, which
Spark aggregates in a single pass. Each training step is then a full-batch update over all pairs
in all baskets, at a cost that depends only on the catalogue size.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Adam optimizer settings. The betas are the standard decay rates for the two gradient moments.
N_TRAINING_STEPS = 200
LEARNING_RATE = 0.01
ADAM_BETAS = (0.9, 0.999)

# A product never co-occurs with itself, so without L2 regularization the embeddings would grow
# without bound to drive that probability to zero.
REGULARIZATION_STRENGTH = 0.01


def build_cooccurrence_matrix(
    sentences: DataFrame, words: Sequence[str], window: int
) -> np.ndarray:
    """Build the weighted [word, context word] co-occurrence matrix from the `words` column.

    As in word2vec, a pair's weight decays linearly with distance, from `window` down to 1.
    """
    count_partition = partial(_count_pairs, pa.array(words, pa.string()), window)
    partial_counts = sentences.select("words").mapInArrow(
        count_partition, "pair long, weight long"
    )
    pairs = (
        partial_counts.groupBy("pair").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros((len(words), len(words)))
    weights.flat[pairs["pair"].to_numpy()] = pairs["weight"].to_numpy()
    return weights + weights.T


def fit_skip_gram(cooccurrences: np.ndarray, vector_size: int, seed: int) -> np.ndarray:
    """Fit [word, dimension] embeddings that maximize the likelihood of the co-occurrences."""
    rng = np.random.default_rng(seed % 2**64)
    vectors = (rng.random((2, len(cooccurrences), vector_size)) - 0.5) / vector_size
    pair_freqs = cooccurrences / max(cooccurrences.sum(), 1)
    word_freqs = pair_freqs.sum(axis=1, keepdims=True)
    first_moment = np.zeros_like(vectors)
    second_moment = np.zeros_like(vectors)
    for step in range(1, N_TRAINING_STEPS + 1):
        word_vectors, context_vectors = vectors
        logits = word_vectors @ context_vectors.T
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = (
            word_freqs * exp_logits / exp_logits.sum(axis=1, keepdims=True) - pair_freqs
        )
        gradient = np.stack([errors @ context_vectors, errors.T @ word_vectors])
        gradient += REGULARIZATION_STRENGTH * word_freqs * vectors
        first_moment += (1 - ADAM_BETAS[0]) * (gradient - first_moment)
        second_moment += (1 - ADAM_BETAS[1]) * (gradient**2 - second_moment)
        gradient_rms = np.sqrt(second_moment / (1 - ADAM_BETAS[1] ** step)) + 1e-15
        vectors -= (
            LEARNING_RATE * first_moment / (1 - ADAM_BETAS[0] ** step) / gradient_rms
        )
    return vectors[0]


def _count_pairs(
    words: pa.Array, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weights = np.zeros(len(words) ** 2, np.int64)
    for batch in batches:
        word_ids = (
            pc.index_in(batch["words"].flatten(), words).to_numpy().astype(np.int64)
        )
        sentence_ids = pc.list_parent_indices(batch["words"]).to_numpy()
        for distance in range(1, window + 1):
            left_idx = np.flatnonzero(
                sentence_ids[:-distance] == sentence_ids[distance:]
            )
            pair_ids = word_ids[left_idx] * len(words) + word_ids[left_idx + distance]
            np.add.at(weights, pair_ids, window + 1 - distance)
    observed_pairs = np.flatnonzero(weights)
    yield pa.record_batch({"pair": observed_pairs, "weight": weights[observed_pairs]})
