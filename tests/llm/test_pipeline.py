"""Tests for the corpus pipeline and the predefined queries, using synthetic input folders."""

import random
import re
from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_text_df,
    prose,
    with_edge_case_rows,
    words,
    write_input_tables,
)
from tillwise.llm import frames, queries
from tillwise.llm.frames import SHUFFLE_CLEANUP, stored
from tillwise.session import run_in_parallel

QUERIES = [
    queries.token_digests,
    queries.similar_documents,
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.license_findings,
    queries.toxicity_scores,
    queries.benchmark_leaks,
    queries.quality_scores,
    queries.shard_layout,
    queries.deduplicated_lines,
    corpus_pipeline.run,
]


def test_each_stage_removes_expected_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(9)
    first = prose(rng)
    second = prose(rng)
    benchmark_item = prose(rng, 2)
    essay = " ".join(words(rng, 200))
    footer = "This footer stands under many a page."
    texts = [
        f"Home | News | Help\n{first}\n{footer}",
        f"{second}\n{footer.replace('many', 'any')}",
        f"{essay}.",
        " | ".join(words(rng, 40)),
        first,
        f"{essay} and a few more words.",
        f"{prose(rng)} {benchmark_item}",
        " ".join(essay.split()[100:] + essay.split()[:100]) + ".",
    ]
    input_dir = write_input_tables(
        tmp_path, [*texts, *EDGE_CASE_TEXTS], items=[benchmark_item]
    )
    stage_outputs = []

    def store_and_capture(df):
        stage_outputs.append(stored(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", store_and_capture)
    encoded_df = corpus_pipeline.run(spark, input_dir).where(
        "n_tokens * 4 = length(tokens)"
    )
    expected_ids_by_stage = [
        [0, 1, 2, 4, 5, 6, 7],
        [0, 1, 2, 6, 7],
        [0, 1, 2, 6],
        [0, 1, 2],
    ]
    for stage_df, ids in zip(stage_outputs[:-1], expected_ids_by_stage, strict=True):
        assert (
            stage_df.dtypes == queries.read_table(spark, input_dir, "documents").dtypes
        )
        assert (
            sorted(
                row.doc_id for row in stage_df.where("n_chars = length(text)").collect()
            )
            == ids
        )

    expected_texts = [f"{first}\n{footer}", second, f"{essay}."]
    digests = [sha256(text.encode()).hexdigest() for text in expected_texts]
    assert to_multiset(encoded_df.select("doc_id", "decoded_sha256")) == to_multiset(
        enumerate(digests)
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, side_by_side, name
):
    rows = with_edge_case_rows([prose(random.Random(n)) for n in range(3)])
    input_dir = write_input_tables(tmp_path, items=[None, rows[1][1]])

    def count_removed_rows(name):
        documents_df = make_text_df(spark, rows)
        result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, input_dir)
        assert name == "byte_bpe" or result_df.columns == documents_df.columns
        return len(rows) - len(result_df.collect())

    expected_removed_counts = {
        "quality_rules": len(EDGE_CASE_TEXTS) + 2,
        "line_dedup": 1,
        "near_duplicates": 3,
        "decontamination": 1,
        "byte_bpe": 0,
    }
    assert side_by_side(count_removed_rows) == expected_removed_counts[name]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_empty_results(spark, tmp_path, side_by_side, query):
    input_dir = write_input_tables(tmp_path)
    assert side_by_side(lambda query: query(spark, input_dir).collect()) == []


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.quality_verdicts])
def test_sql_operator_plans_avoid_python_execution(
    spark, small_dir, monkeypatch, capsys, query
):
    materialize = frames.materialize
    monkeypatch.setattr(
        frames, "materialize", lambda df: df.explain() or materialize(df)
    )
    query(spark, small_dir).explain()
    plans = capsys.readouterr().out
    assert "FileScan parquet" in plans
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize(
    "query", [queries.token_digests, queries.quality_verdicts, queries.license_findings]
)
def test_row_wise_operators_prune_columns_and_avoid_shuffles(
    spark, small_dir, capsys, query
):
    query(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<doc_id:bigint,text:string>" in plan
        and "Exchange" not in plan
    )


def test_concurrent_materialization_preserves_session_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP)
    counts = run_in_parallel(
        spark, lambda n: stored(spark.range(n).repartition(2)).count(), range(4)
    )
    assert counts == [0, 1, 2, 3]
    assert spark.conf.get(SHUFFLE_CLEANUP) == original_value
