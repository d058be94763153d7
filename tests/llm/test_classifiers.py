"""Tests for the toxicity and quality classifiers. The labeled texts defined here are synthetic."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    TOXIC_WORDS,
    to_multiset,
    make_text_df,
    prose,
    with_edge_case_rows,
    words,
    write_input_tables,
)
from tillwise.llm import queries, toxicity
from tillwise.llm.batches import Strings
from tillwise.llm.fitting import TrainingSample, TrainingConfig, sample_training_data
from tillwise.llm.quality_model import (
    PASSAGE_WORDS,
    AttentionNetwork,
    describe_passages,
    score_quality,
)
from tillwise.llm.toxicity import (
    ConvolutionalNetwork,
    compute_embedding_indices,
    flag_toxic,
    with_thresholds,
)

LABEL_SCHEMA = "doc_id long, label int"
SCORERS = {"toxic": queries.toxicity_scores, "quality": queries.quality_scores}


def strings(texts) -> Strings:
    return Strings.of(pa.array(texts, pa.string()))


def log_loss(log_odds, targets) -> float:
    return (np.logaddexp(0, log_odds) - targets * log_odds).sum()


def assert_gradients_match_loss(weights, gradients, loss_fn) -> None:
    """Check each gradient against a finite difference of the loss along a random direction."""
    rng = np.random.default_rng(0)
    for name, gradient in gradients.items():
        step = 1e-6 * rng.normal(size=gradient.shape) * (gradient != 0)
        baseline_loss = loss_fn()
        weights[name] += step
        assert loss_fn() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name
        assert gradient.any(), name
        weights[name] -= step


def test_cnn_gradients_match_finite_differences():
    network = ConvolutionalNetwork(seed=1)
    targets = np.array([1.0, 0.0, 1.0])
    network.embeddings = network.embeddings.astype(float) * 30
    network.weights = {
        name: value.astype(float) for name, value in network.weights.items()
    }
    network.weights["output"] += 0.3
    texts = strings([prose(random.Random(i)) for i in range(3)])
    windows = network.strongest_windows(compute_embedding_indices(texts))
    gradients, word_gradients = network.gradients(windows, targets)
    gradients["embeddings"] = np.zeros_like(network.embeddings)
    np.add.at(gradients["embeddings"], windows, word_gradients)
    weights = {**network.weights, "embeddings": network.embeddings}
    assert_gradients_match_loss(
        weights, gradients, lambda: log_loss(network.log_odds(texts), targets)
    )


def test_attention_gradients_match_finite_differences():
    network = AttentionNetwork(seed=1)
    targets = np.array([1.0, 0.0, 1.0])
    network.weights["output"] += 0.3
    bags = describe_passages(
        strings([prose(random.Random(i), 9 * i) for i in range(3)])
    )
    gradients = network.gradients(*bags, targets)
    assert_gradients_match_loss(
        network.weights,
        gradients,
        lambda: log_loss(network.forward(*bags).log_odds, targets),
    )


def test_chunked_pooling_matches_single_pass(monkeypatch):
    network = ConvolutionalNetwork(seed=2)
    embedding_indices = compute_embedding_indices(strings([prose(random.Random(1))]))
    expected = network.forward(network.strongest_windows(embedding_indices))[1]
    monkeypatch.setattr(toxicity, "WORDS_AT_ONCE", 7)
    np.testing.assert_allclose(
        network.forward(network.strongest_windows(embedding_indices))[1], expected, 1e-5
    )


def test_wide_filters_learn_toxic_phrase_of_benign_words():
    rng = random.Random(3)
    texts = []
    targets = np.arange(900, dtype=np.float32) % 2
    for is_toxic in targets:
        parts = words(rng, 12) + (["go away"] if is_toxic else ["away", "go there"])
        texts.append(" ".join(rng.sample(parts, len(parts))))
    network = ConvolutionalNetwork.fit(
        TrainingSample([strings(texts[:800])], targets[:800]), TrainingConfig()
    )
    assert ((network.log_odds(strings(texts[800:])) > 0) == targets[800:]).mean() > 0.95


def test_flags_toxic_words_at_end_of_long_text(spark):
    rng = random.Random(4)
    texts = [
        f"{prose(rng)} {rng.choice(TOXIC_WORDS) * (i % 4 == 0)}" for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(300)] + [
        (None, 1),
        (7, None),
        (8, 1),
        (9, 5),
    ]
    long_text = prose(rng, 6_000)
    rows = with_edge_case_rows(
        [*texts, long_text, f"{long_text} {' '.join(TOXIC_WORDS).upper()}!"]
    )
    docs_df = make_text_df(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id") % 3 > 0, "en")
    )
    result_df = flag_toxic(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    expected = [
        (doc_id, any(word in (text or "").lower() for word in TOXIC_WORDS))
        for doc_id, text in rows
    ]
    assert to_multiset(result_df.select("doc_id", "flagged")) == to_multiset(expected)
    assert result_df.where("score BETWEEN 0 AND 1").count() == len(rows)


def test_per_language_thresholds_require_min_examples(spark):
    schema = "lang string, score double, label double"
    labeled_rows = [
        ("en", 0.105, 0.0),
        ("en", 0.305, 1.0),
        ("de", 0.605, 0.0),
        ("de", 0.805, 1.0),
    ] * 3
    examples_df = spark.createDataFrame(
        [*labeled_rows, ("fr", 0.9, 1.0), (None, 0.0, 0.0)], schema
    )
    languages_df = examples_df.select("lang").distinct()
    thresholds = dict(
        with_thresholds(languages_df, examples_df, min_examples=3).collect()
    )
    assert thresholds == {"en": 0.2, "de": 0.7, "fr": 0.2, None: 0.2}
    assert {
        row.threshold
        for row in with_thresholds(languages_df, examples_df, 50).collect()
    } == {0.5}


def test_attention_identifies_corrupted_passage(spark):
    rng = random.Random(5)
    texts = []
    corrupted_index = {}
    for doc_id in range(400):
        passages = [words(rng, PASSAGE_WORDS) for _ in range(6)]
        if doc_id % 2:
            corrupted_index[doc_id] = rng.randrange(6)
            passages[corrupted_index[doc_id]] = [
                f"{word.upper()}$$" for word in passages[corrupted_index[doc_id]]
            ]
        texts.append("\n".join(map(" ".join, passages)))
    rows = with_edge_case_rows([*texts, prose(rng, 12_000)])
    labels_df = spark.createDataFrame(
        [(i, 1 - i % 2) for i in range(2, 300)], LABEL_SCHEMA
    )
    scored_rows = score_quality(make_text_df(spark, rows), labels_df).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert min(row.n_passages for row in scored_rows) == 1
    held_out_rows = [row for row in scored_rows if row.doc_id in range(300, 400)]
    rejected = {row.doc_id: row.key_passage for row in held_out_rows if row.score < 0.5}
    assert rejected == {
        doc_id: index for doc_id, index in corrupted_index.items() if doc_id >= 300
    }


def test_sample_is_bounded_deduplicated_untruncated_and_partition_independent(spark):
    texts = [prose(random.Random(i % 30)) for i in range(60)]
    labels_df = spark.createDataFrame(
        [(i, int(i < 30)) for i in range(60)], LABEL_SCHEMA
    )

    def sample_texts(docs_df, **limits):
        sample = sample_training_data(docs_df, labels_df, TrainingConfig(**limits))
        assert set(sample.targets) == {0.5}
        return [text for chunk in sample.texts for text in chunk.decoded()]

    row_limited = sample_texts(make_text_df(spark, enumerate(texts)), max_rows=10)
    assert len(set(row_limited) & set(texts)) == len(row_limited) == 10
    assert (
        sample_texts(
            make_text_df(spark, enumerate(texts[::-1])).coalesce(1), max_rows=10
        )
        == row_limited
    )
    byte_limited = sample_texts(make_text_df(spark, enumerate(texts)), max_bytes=2_000)
    assert 1_500 < len("".join(byte_limited).encode()) <= 2_000


@pytest.mark.parametrize("label", SCORERS)
def test_held_out_accuracy_on_reference_data(spark, medium_dir, label):
    labels_df = queries.read_table(spark, medium_dir, "labels")
    scores_pdf = SCORERS[label](spark, medium_dir).join(labels_df, "doc_id").toPandas()
    assert list(scores_pdf["held_out"]) == [
        crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores_pdf["doc_id"]
    ]
    positive_rate = (
        scores_pdf[scores_pdf["held_out"]].groupby(label)["predicted"].mean()
    )
    assert positive_rate[0] < 0.1 and positive_rate[1] > 0.8


@pytest.mark.parametrize("label", SCORERS)
def test_held_out_labels_are_excluded_from_training(spark, tmp_path, label):
    texts = [prose(random.Random(i)) for i in range(60)]
    labels = [(i, i % 2, i % 2) for i in range(60) if crc32(str(i).encode()) % 3 == 1]
    result_df = SCORERS[label](
        spark, write_input_tables(tmp_path, texts, labels=labels)
    )
    assert [row.score for row in result_df.collect()] == [0.5] * 60
