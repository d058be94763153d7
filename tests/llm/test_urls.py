"""Tests for URL filtering. All URLs in this module are synthetic."""

import random
from collections import Counter, defaultdict
from math import log
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.checks import assert_same_rows
from tests.llm.corpus import (
    to_multiset,
    make_text_df,
    read_rows,
    run_sql,
    words,
    write_input_tables,
)
from tillwise.llm import queries, queries_sql, urls
from tillwise.llm.urls import ModelSettings, Rule, filter_urls

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net/",
    "http://example.net",
    "http://example.net?x=/en/",
    "HTTP://WWW.Example.NET/en/A#/de/",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://internet/",
    "http://example.net:80/en/",
    "http://É.example.com/de/\n😀",
    "a?b://x.org/fr/://example.net/",
    "http://long.org/" + "a/" * 50_000,
]


def test_hosts_paths_and_rules_match_sql(spark, medium_dir, tmp_path):
    dataset_urls = [row["url"] for row in read_rows(medium_dir, "pages")]
    input_dir = write_input_tables(tmp_path, urls=[*EDGE_CASE_URLS, *dataset_urls])
    verdicts_df = queries.url_verdicts(spark, input_dir)
    assert {row.verdict for row in verdicts_df.filter("rule IS NULL").collect()} == {
        "allow",
        "block",
    }
    rule_verdict = F.when(F.isnotnull("rule"), F.col("verdict")).alias("verdict")
    actual_df = verdicts_df.select("page_id", "host", "path", "rule", rule_verdict)
    assert_same_rows(actual_df, run_sql(input_dir, queries_sql.URL_RULE_VERDICTS))


def mean_log_likelihood(
    address: str, examples: list[str], settings: ModelSettings
) -> float:
    def iter_char_contexts(text):
        padded = urls.START * settings.order + text + urls.END
        for i in range(settings.order, len(padded)):
            yield padded[i], [padded[i - n : i] for n in range(settings.order + 1)]

    next_char_counts = defaultdict(Counter)
    for example in examples:
        for char, contexts in iter_char_contexts(example):
            for context in contexts:
                next_char_counts[context][char] += 1
    log_probs = []
    for char, contexts in iter_char_contexts(address):
        prob = urls.UNIFORM_PROBABILITY
        for counts in (next_char_counts[context] for context in contexts):
            if counts.total() >= settings.min_context_count:
                prob = (counts[char] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        log_probs.append(log(prob))
    return fmean(log_probs)


def test_unseen_urls_are_classified_and_scores_match_brute_force(
    spark, without_broadcasts
):
    rng, settings = random.Random(4), ModelSettings()

    def make_address(verdict):
        if verdict == "allow":
            return "{}.example/{}/{}".format(*words(rng, 3))
        return f"win-{rng.randrange(10**6)}.example/?id={rng.getrandbits(40):x}"

    labeled_rows = [(make_address(verdict), verdict) for verdict in urls.VERDICTS * 150]
    labeled_df = spark.createDataFrame(
        labeled_rows + labeled_rows[:1] * 200, "address string, verdict string"
    )
    examples_df = labeled_df.withColumn("url", F.concat(F.lit("http://"), "address"))
    train_set = labeled_df.filter(
        F.pmod(F.xxhash64("address"), settings.calibration_folds) != 0
    ).distinct()
    train_set = {
        v: [address for address, label in train_set.collect() if label == v]
        for v in urls.VERDICTS
    }

    unseen_rows = [(make_address(verdict), verdict) for verdict in urls.VERDICTS * 15]
    pages_df = make_text_df(
        spark,
        enumerate(f"https://{address}#top" for address, _ in unseen_rows),
        "page_id",
        "url",
    )
    actual = (
        filter_urls(pages_df, [], examples_df, settings).orderBy("page_id").collect()
    )
    assert [row.verdict for row in actual] == [verdict for _, verdict in unseen_rows]
    for row, (address, _) in zip(actual, unseen_rows):
        allow_score, block_score = (
            mean_log_likelihood(address, train_set[v], settings) for v in urls.VERDICTS
        )
        assert row.log_ratio == pytest.approx(block_score - allow_score, abs=1e-5)


def test_only_rules_block_without_examples_of_both_classes(spark):
    rows = [
        (1, "http://a.test/x"),
        (1, "http://a.test/x"),
        (None, "http://b.test/x"),
        (2, None),
    ]
    rules = [Rule("block", "A.test"), Rule("allow", "a.test")]
    actual_df = filter_urls(make_text_df(spark, rows, "page_id", "url"), rules)
    expected = [
        (1, "block", None),
        (1, "block", None),
        (None, "allow", None),
        (2, "allow", None),
    ]
    assert to_multiset(
        actual_df.select("page_id", "verdict", "p_block")
    ) == to_multiset(expected)


def test_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="maybe"):
        Rule("maybe", "example.org")
