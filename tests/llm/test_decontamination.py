"""Decontamination tests. The benchmark items and corrupted copies defined here are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    to_multiset,
    edit_distance_last_row,
    apply_random_edits,
    make_text_df,
    prose,
    read_rows,
    with_edge_case_rows,
    words,
)
from tillwise.llm import decontamination, queries
from tillwise.llm.batches import Strings
from tillwise.llm.decontamination import (
    DecontaminationSettings,
    decontaminate,
    find_contaminated_spans,
    flag_contamination,
)


@pytest.mark.parametrize(("q", "hits_at_once"), [(3, 2**20), (5, 40), (8, 2**20)])
def test_qgram_filter_and_banded_alignment_match_full_alignment(
    monkeypatch, q, hits_at_once
):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", hits_at_once)
    monkeypatch.setattr(decontamination, "BANDS_AT_ONCE", 50)
    rng = random.Random(q)
    settings = DecontaminationSettings(40, 10, max_error_percent=15, q=q)
    n_matches = 0
    for _ in range(60):
        passages = [
            "".join(rng.choices("abcd", k=rng.randint(10, 40))) for _ in range(4)
        ]
        edited_passages = [
            apply_random_edits(rng, passage, rng.randint(0, 7), "abcd")
            for passage in passages
        ]
        text = "".join(rng.choices("abcd", k=rng.randint(0, 9))).join(edited_passages)
        index, actual = decontamination._PassageIndex(passages, settings), {}
        padded = np.array([0] * 9 + [ord(char) for char in text] + [0] * 9, np.uint32)
        for passage_ids, _, distances in index.matches(padded):
            for passage_id, distance in zip(passage_ids, distances):
                actual[passage_id] = min(actual.get(passage_id, distance), distance)
        min_distances = [
            min(edit_distance_last_row(passage, text, anywhere=True))
            for passage in passages
        ]
        assert actual == {
            i: distance
            for i, distance in enumerate(min_distances)
            if distance <= index.budgets[i]
        }
        n_matches += len(actual)
    assert 40 < n_matches < 220


@pytest.mark.parametrize("block_passages", [6, 1000])
def test_detects_exact_edited_reformatted_and_partial_leaks(
    spark, without_broadcasts, block_passages
):
    rng = random.Random(6)
    item = prose(rng, 2)
    long_item = prose(rng, 5)
    clean_text = prose(rng)
    contaminated_texts = [
        item,
        f"{prose(rng)} {apply_random_edits(rng, item, 8)} {prose(rng)}",
        "😀 " + item.title().replace("Ss", "ß").replace(" ", " ,\n "),
        f"{prose(rng)}{long_item[130:290]}",
        f"{prose(rng, 12_000)}\n{item}",
    ]
    rows = with_edge_case_rows(
        [*contaminated_texts, clean_text, item[:50], item[50:100], "what is it"]
    )
    items = [
        (1, item),
        (1, item),
        (None, long_item),
        (3, None),
        (4, ""),
        (5, "What is it?"),
    ]
    docs_df = make_text_df(spark, rows)
    benchmark_df = make_text_df(spark, items, "item_id")
    settings = DecontaminationSettings(block_passages=block_passages)

    flags_df = flag_contamination(
        docs_df.coalesce(1).sortWithinPartitions("doc_id"), benchmark_df, settings
    )
    expected = [
        (doc_id, text in contaminated_texts, int(text in contaminated_texts))
        for doc_id, text in rows
    ]
    assert to_multiset(flags_df.drop("leaks")) == to_multiset(expected)
    clean_df = decontaminate(docs_df, benchmark_df, settings)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        row for row in rows if row[1] not in contaminated_texts
    )


def test_segment_search_matches_aligning_every_passage():
    rng = random.Random(1)
    settings = DecontaminationSettings(20, 10, max_error_percent=15, q=3)
    n_matches = 0
    for _ in range(150):
        item, start = "".join(rng.choices("abcd", k=55)), rng.randrange(35)
        text = apply_random_edits(
            rng, item[start : start + 20], rng.randint(0, 7), "abcd"
        )
        ((segments,),) = decontamination._split_into_segments(
            Strings.of(pa.array([item])), settings
        )
        padded = np.array([0] * 4 + [ord(char) for char in text] + [0] * 4, np.uint32)
        matches = decontamination._PassageIndex(segments, settings).matches(padded)
        actual = min(
            (distance for *_, distances in matches for distance in distances),
            default=None,
        )
        min_distance = min(
            min(edit_distance_last_row(item[i : i + 20], text, anywhere=True))
            for i in range(36)
        )
        assert actual == (min_distance if min_distance <= 3 else None)
        n_matches += actual is not None
    assert 50 < n_matches < 140


def test_detects_excerpts_at_any_offset_and_standalone_lines(spark):
    rng = random.Random(2)
    item = " ".join(words(rng, 50))
    line = "Which river flows through the most countries?"
    texts = [item[i : i + 92] for i in range(len(item) - 91)] + [
        f"{prose(rng)}\n{line}"
    ]
    items = [(1, item), (2, f"{prose(rng, 2)}\n{line}\nThe Danube.\n{prose(rng, 2)}")]
    docs_df = make_text_df(spark, enumerate([*texts, "The Danube."]))
    clean_df = decontaminate(docs_df, make_text_df(spark, items, "item_id"))
    assert to_multiset(clean_df.select("text")) == to_multiset([("The Danube.",)])


def test_span_offsets_refer_to_original_text(spark):
    item = "which of these rivers flows through the most countries"
    text = f"É😀 --- quiz:   {item.upper().replace(' ', '  ')}?? Nobody knew."
    benchmark_df = make_text_df(spark, [(7, item), (8, item)], "item_id")
    spans_df = find_contaminated_spans(
        make_text_df(spark, [(1, "first"), (2, text)]).coalesce(1), benchmark_df
    )
    span = text.index("WHICH"), text.index("??")
    assert to_multiset(spans_df.filter("edits = 0")) == to_multiset(
        [(2, 7, *span, 0), (2, 8, *span, 0)]
    )


def test_handles_highly_repetitive_texts(spark):
    benchmark_df = make_text_df(spark, [(1, "ab" * 100)], "item_id")
    flags_df = flag_contamination(
        make_text_df(spark, [(1, "ab" * 40_000), (2, "ab" * 20)]), benchmark_df
    )
    assert to_multiset(flags_df.select("doc_id", "contaminated")) == to_multiset(
        [(1, True), (2, False)]
    )


def test_empty_benchmark_flags_no_documents(spark):
    flags_df = flag_contamination(
        make_text_df(spark, [(1, "text")]), make_text_df(spark, [], "item_id")
    )
    assert [tuple(row) for row in flags_df.collect()] == [(1, False, 0, [])]


def test_detects_verbatim_leaks_in_reference_data_with_few_extra_matches(
    spark, medium_dir
):
    items = read_rows(medium_dir, "benchmark")
    verbatim_leaks = {
        (row["doc_id"], item["item_id"])
        for row in read_rows(medium_dir, "documents")
        for item in items
        if item["text"] in row["text"]
    }
    rows = queries.benchmark_leaks(spark, medium_dir).collect()
    detected_leaks = {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
    assert (
        verbatim_leaks
        and verbatim_leaks <= detected_leaks
        and len(detected_leaks) <= 1.1 * len(verbatim_leaks)
    )
