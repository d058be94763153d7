"""A convolutional toxicity classifier with decision thresholds calibrated per language.

Words are mapped to hashed embeddings, convolved with filters of several widths over the full text,
and max-pooled into a logistic output layer (Kim, 2014). The network is trained in NumPy on a
bounded sample. Scoring and calibration run on the cluster over all rows.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm import fitting
from tillwise.llm.batches import ALPHANUMERIC, Strings, splitmix64
from tillwise.llm.fitting import Adam, TrainingSample, TrainingConfig, Weights, sigmoid
from tillwise.llm.frames import lookup, stored, text_or_empty
from tillwise.operators.layout import join_group_summary

HASH_BITS, DIMENSIONS = 20, 8
WIDTHS, FILTERS_PER_WIDTH = (1, 2, 3), 8

# The k in k-max pooling. Several maxima per filter separate an isolated word from sustained abuse.
MAXIMA = 3

# A word's embedding sums one row for the whole word and one for each of these prefix lengths.
# Inflections share prefixes, and no single hash collision makes two words indistinguishable.
STEM_BYTES = (4, 5, 6, 7)
ROWS_PER_WORD = 1 + len(STEM_BYTES)
PADDING = 2**HASH_BITS

# Z-score of the Wilson lower bound on a word's toxic rate, used to initialise the embeddings.
CAUTION = 3.0

# Words per chunk when convolving a long text, and texts per batch when scoring.
WORDS_AT_ONCE, TEXTS_AT_ONCE = 4096, 256

# One in this many labelled texts is held out from training for calibration.
CALIBRATION_FOLDS = 5
THRESHOLD_STEPS = 100


def flag_toxic(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    min_examples: int = 10,
) -> DataFrame:
    """Return `doc_id`, `score`, `lang`, `threshold` and `flagged` for each input row.

    `documents` must have a `lang` column, and `labels` has `doc_id` and `label` (1 for toxic). The
    score depends only on the text. A text with no words gets the network's baseline score, and if
    there are no labels all scores are 0.5. Conflicting labels for the same text are averaged.

    A document is flagged if its score exceeds the threshold that maximises F1 on the held-out
    labels for its language. A null language, or one with fewer than `min_examples` held-out
    examples of either class, falls back to the global threshold, and then to 0.5.
    """
    is_held_out = (
        F.pmod(F.xxhash64(text_or_empty(), F.lit(config.seed)), CALIBRATION_FOLDS) == 0
    )
    sample = fitting.sample_training_data(
        documents.filter(~is_held_out), labels, config
    )
    network = ConvolutionalNetwork.fit(sample, config)
    input_df = documents.select(
        "doc_id", "lang", is_held_out.alias("held_back"), "text"
    )
    scores = stored(fitting.scored(input_df, network.log_odds))

    examples = scores.filter("held_back").join(
        fitting.aggregate_valid_labels(labels), "doc_id"
    )
    calibrated_df = with_thresholds(scores, examples, min_examples)
    flagged = (F.col("score") > F.col("threshold")).alias("flagged")
    return calibrated_df.select("doc_id", "score", "lang", "threshold", flagged)


def with_thresholds(
    scores: DataFrame, examples: DataFrame, min_examples: int
) -> DataFrame:
    """Add a `threshold` column, calibrated on the `lang`, `score` and `label` of `examples`."""
    score_bin = F.greatest(
        F.ceil(F.col("score") * THRESHOLD_STEPS) - 1, F.lit(0)
    ).alias("step")
    aggregations = [F.sum("label").alias("toxic"), F.count("*").alias("n")]
    histogram = stored(examples.groupBy("lang", score_bin).agg(*aggregations))
    per_lang_df = lookup(_select_best_thresholds(histogram, min_examples))
    pooled_df = _select_best_thresholds(
        histogram.withColumn("lang", F.lit("all")), min_examples
    )
    global_df = pooled_df.select(F.col("threshold").alias("overall"))
    joined_df = join_group_summary(
        scores.join(per_lang_df, "lang", "left"), global_df, []
    )
    threshold = F.coalesce("threshold", "overall", F.lit(0.5))
    return joined_df.select(*scores.columns, threshold.alias("threshold"))


def _select_best_thresholds(histogram: DataFrame, min_examples: int) -> DataFrame:
    """Select the median of the best-F1 thresholds for each language with enough examples."""
    cutoff = F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
    predicted = (F.col("step") >= F.col("cut")).cast("int")
    toxic, n = F.col("toxic"), F.col("n")
    candidates_df = (
        histogram.withColumn("cut", cutoff)
        .groupBy("lang", "cut")
        .agg(
            F.try_divide(
                2 * F.sum(toxic * predicted), F.sum(n * predicted + toxic)
            ).alias("f1"),
            F.least(F.sum(toxic), F.sum(n - toxic)).alias("rarer"),
        )
        .filter(F.col("rarer") >= min_examples)
        .withColumn("best", F.max("f1").over(Window.partitionBy("lang")))
    )
    median = F.percentile_approx("cut", 0.5) / THRESHOLD_STEPS
    return (
        candidates_df.filter("f1 = best").groupBy("lang").agg(median.alias("threshold"))
    )


def compute_embedding_indices(texts: Strings) -> list[np.ndarray]:
    """Return a matrix of embedding row indices for each text, with one column per word."""
    words, offsets = texts.lower().words(ALPHANUMERIC)
    prefixes = words.heads()
    stems = [
        splitmix64((prefixes << np.uint64(64 - 8 * size)) + np.uint64(size))
        for size in STEM_BYTES
    ]
    indices = np.stack([words.hashes(), *stems]) >> np.uint64(64 - HASH_BITS)
    return np.split(indices.astype(np.int32), offsets[1:-1], axis=1)


class ConvolutionalNetwork:
    """A text CNN. All filters are stored at the maximum width; `reach` masks the narrower ones."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        widths = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
        self.reach = np.arange(max(WIDTHS) * DIMENSIONS) < widths[:, None] * DIMENSIONS
        self.embeddings = 0.01 * rng.standard_normal(
            (PADDING + 1, DIMENSIONS), np.float32
        )
        self.embeddings[PADDING] = 0
        self.weights: Weights = {
            "filters": 0.3
            * rng.standard_normal(self.reach.shape, np.float32)
            * self.reach,
            "filter_bias": np.zeros(len(widths), np.float32),
            "output": np.zeros((MAXIMA, len(widths)), np.float32),
            "output_bias": np.zeros(1, np.float32),
        }

    @classmethod
    def fit(
        cls, sample: TrainingSample, config: TrainingConfig
    ) -> "ConvolutionalNetwork":
        network = cls(config.seed)
        texts = [
            rows for chunk in sample.texts for rows in compute_embedding_indices(chunk)
        ]
        network._start_from_counts(texts, sample.targets)
        optimiser = Adam(network.weights, config.learning_rate)
        for batch in config.batches(len(texts)):
            windows = network.strongest_windows([texts[i] for i in batch])
            weight_grads, embedding_grads = network.gradients(
                windows, sample.targets[batch]
            )
            optimiser.step(weight_grads)
            # Use plain SGD: an adaptive step would move a word seen once as far as a common one.
            updates = config.learning_rate * embedding_grads.ravel()
            for flat_indices in windows[..., None] * DIMENSIONS + np.arange(DIMENSIONS):
                np.subtract.at(
                    network.embeddings.ravel(), flat_indices.ravel(), updates
                )
            network.embeddings[PADDING] = 0
        return network

    def log_odds(self, texts: Strings) -> np.ndarray:
        rows = compute_embedding_indices(texts)
        batches = (
            rows[i : i + TEXTS_AT_ONCE] for i in range(0, len(rows), TEXTS_AT_ONCE)
        )
        return np.concatenate(
            [self.forward(self.strongest_windows(batch))[-1] for batch in batches]
        )

    def strongest_windows(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Apply k-max pooling and return the embedding indices of each filter's top windows.

        The axes are (embedding row of the word, text, rank, filter, position in the window).
        """
        max_width = max(WIDTHS)
        padding = np.full((ROWS_PER_WORD, max(max_width, MAXIMA)), PADDING, np.int32)
        windows = []
        for rows in texts:
            padded = np.concatenate([padding, rows, padding], axis=1)
            offsets = range(0, padded.shape[1] - max_width + 1, WORDS_AT_ONCE)
            peaks, positions = zip(
                *[peak for offset in offsets for peak in self._peaks(padded, offset)]
            )
            order = np.argsort(-np.array(peaks), axis=0, kind="stable")[:MAXIMA]
            starts = np.take_along_axis(np.array(positions), order, axis=0)
            windows.append(
                padded.take(starts[:, :, None] + np.arange(max_width), axis=1)
            )
        return np.stack(windows, axis=1)

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window embeddings, the pooled activations, and each text's log-odds."""
        weights = self.weights
        inputs = self._embedded(windows).reshape(-1, MAXIMA, *self.reach.shape)
        pooled = np.maximum(
            (inputs * weights["filters"]).sum(axis=3) + weights["filter_bias"], 0
        )
        log_odds = (pooled * weights["output"]).sum(axis=(1, 2)) + weights[
            "output_bias"
        ]
        return inputs, pooled, log_odds

    def gradients(
        self, windows: np.ndarray, targets: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the summed log-loss gradients for the weights and each window's embeddings."""
        inputs, pooled, log_odds = self.forward(windows)
        errors = (sigmoid(log_odds) - targets)[:, None, None]
        conv_grads = (errors * self.weights["output"] * (pooled > 0))[..., None]
        weight_grads = {
            "filters": (conv_grads * inputs).sum(axis=(0, 1)) * self.reach,
            "filter_bias": conv_grads.sum(axis=(0, 1, 3)),
            "output": (errors * pooled).sum(axis=0),
            "output_bias": errors.sum(axis=(0, 1)),
        }
        embedding_grads = (conv_grads * self.weights["filters"]).reshape(
            *windows.shape[1:], DIMENSIONS
        )
        return weight_grads, embedding_grads

    def _embedded(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(indices, axis=0) for indices in rows)

    def _peaks(
        self, rows: np.ndarray, offset: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Convolve one chunk of a text and yield each filter's top responses and positions."""
        max_width = max(WIDTHS)
        filters = self.weights["filters"]
        embedded = self._embedded(
            rows[:, offset : offset + WORDS_AT_ONCE + max_width - 1]
        )
        n_windows = len(embedded) - max_width + 1
        filter_ids = np.arange(len(filters))
        responses = (
            filters
            @ np.hstack([embedded[i : i + n_windows] for i in range(max_width)]).T
        )
        for _ in range(MAXIMA):
            best = responses.argmax(axis=1)
            yield responses[filter_ids, best], offset + best
            responses[filter_ids, best] = -np.inf

    def _start_from_counts(
        self, texts: Sequence[np.ndarray], targets: np.ndarray
    ) -> None:
        """Initialise the first embedding dimension from each row's association with toxic texts.

        Max pooling only backpropagates to the selected windows, and with random initialisation the
        few informative words in a long text would rarely be selected. The value is the log ratio of
        the row's toxic rate (its Wilson lower bound) to the overall toxic rate, floored at zero.
        """
        n_texts, n_toxic = np.zeros((2, PADDING + 1))
        for rows, target in zip(texts, targets):
            # Fancy-indexed `+=` counts a repeated index once, so these are document frequencies.
            n_texts[rows] += 1
            n_toxic[rows] += target
        prior = fitting.prior_log_odds(targets)
        z = CAUTION
        margin = z * np.sqrt(
            n_toxic * (n_texts - n_toxic) / np.maximum(n_texts, 1) + z**2 / 4
        )
        lower_bound = (n_toxic + z**2 / 2 - margin) / (n_texts + z**2)
        self.embeddings[:, 0] = np.log(np.maximum(lower_bound / sigmoid(prior), 1))
        self.weights["output_bias"][:] = prior
