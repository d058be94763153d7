"""Tests for the quality rules. The low-quality sample texts are synthetic."""

import random

import pytest

from tests.checks import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_text_df,
    prose,
    read_rows,
    run_sql,
    with_edge_case_rows,
    write_input_tables,
)
from tillwise.llm import queries, queries_sql
from tillwise.llm.quality_rules import (
    LINE_RULES,
    QualityRules,
    assess_quality,
    clean_documents,
)

LINE_TYPE_CASES = {
    "Home | Shop | Offers | Help": "navigation",
    "Start > Garden > Tools.": "navigation",
    "  » Read more…": "navigation",
    "© Nobody. ALL RIGHTS RESERVED.": "boilerplate",
    "Tous droits RÉSERVÉS.": "boilerplate",
    "a heading without any stop": "punctuation",
    "see file.txt for version 2.0": "punctuation",
    "BUY!!! NOW!!! $$$ cheap.": "punctuation",
    'She said "go home."': None,
    "Really? It goes on after the mark": None,
    "これは文です。": None,
    "Either a | b holds.": None,
    "The privacy policy was the subject of "
    + "a very long debate and " * 9
    + "a vote.": None,
    " \t": None,
}


def test_base_metrics_match_sql(spark, medium_dir, tmp_path):
    rng = random.Random(5)
    repetitive_texts = [
        " ".join(rng.choices(["a", "b", "b\n"], k=size)) for size in range(60)
    ]
    long_text = prose(rng, 5_000)
    dataset_texts = [row["text"] for row in read_rows(medium_dir, "documents")]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "a\na\n \n \na\r\n<#>",
        f"{long_text}\n{long_text[:9_000]}",
        *dataset_texts,
    ]
    input_dir = write_input_tables(tmp_path, texts)
    expected = run_sql(input_dir, queries_sql.QUALITY_MEASURES)
    actual = queries.quality_verdicts(spark, input_dir).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    assert not any(row["kept"] and row["base_failed"] for row in actual.to_pylist())


def test_lines_are_flagged_by_expected_rule(spark):
    actual = (
        assess_quality(make_text_df(spark, enumerate(LINE_TYPE_CASES)))
        .orderBy("doc_id")
        .collect()
    )
    for row, (line, rule) in zip(actual, LINE_TYPE_CASES.items(), strict=True):
        assert [name for name in LINE_RULES if row[f"n_{name}_lines"]] == [rule] * bool(
            rule
        ), line
        assert row.clean_text == ("" if rule else line)


def test_removed_text_threshold_is_inclusive(spark):
    valid_line = "w " * 29 + "x."
    rows = [(0, f"{valid_line}\n{'m' * 40}"), (1, f"{valid_line}\n{'m' * 41}")]
    rules = QualityRules(max_repeat_percent=100)
    actual = (
        assess_quality(make_text_df(spark, rows), rules).orderBy("doc_id").collect()
    )
    assert [row.kept for row in actual] == [True, False]
    assert actual[0].lost_share == pytest.approx(0.4)


def test_cleaning_preserves_columns_and_drops_edge_case_texts(spark):
    first = prose(random.Random(6))
    second = prose(random.Random(7))
    documents_df = make_text_df(
        spark, with_edge_case_rows([f"Sign in\n{first}\n\n{second}", "Menu", second])
    )
    cleaned_df = clean_documents(documents_df)
    assert cleaned_df.columns == documents_df.columns
    expected = [(0, f"{first}\n\n{second}")] * 2 + [(2, second), (None, second)]
    assert to_multiset(
        cleaned_df.where("kept = 'extra'").select("doc_id", "text")
    ) == to_multiset(expected)


def test_verdicts_agree_with_dataset_labels(spark, medium_dir):
    labels_df = queries.read_table(spark, medium_dir, "labels")
    labeled_df = queries.quality_verdicts(spark, medium_dir).join(labels_df, "doc_id")
    labeled_pdf = labeled_df.select("quality", "kept", "base_failed").toPandas()
    assert labeled_pdf.query("quality == 1 and not base_failed")["kept"].mean() > 0.98
    assert labeled_pdf.query("quality == 0")["kept"].mean() < 0.05
