import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.checks import assert_same_rows
from tests.llm.corpus import (
    to_multiset,
    make_text_df,
    run_sql,
    with_edge_case_rows,
    words,
)
from tillwise.llm import jaccard, queries, queries_sql
from tillwise.llm.components import find_connected_components
from tillwise.llm.jaccard import JaccardJoin, JoinSettings


def shingles(text: str | None, width: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id


def brute_force_jaccard_join(rows, settings) -> tuple[list, set]:
    """Compute the expected `classes` and `pairs` rows by comparing all document pairs."""
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text, settings.width) for _, text in rows]
    canonical_ids = [
        (
            min(
                (
                    other_id
                    for other_id, other_set in zip(ids, shingle_sets)
                    if other_set == shingle_set
                ),
                key=id_order,
            )
            if shingle_set
            else doc_id
        )
        for doc_id, shingle_set in zip(ids, shingle_sets)
    ]
    components, degrees, pairs = [{i} for i in range(len(rows))], [0] * len(rows), set()
    for a, b in combinations(range(len(rows)), 2):
        similarity = Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]) or 1,
        )
        if similarity >= Fraction(str(settings.similarity)):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            components = [
                merged if i in merged else component
                for i, component in enumerate(components)
            ]
            if similarity < 1:
                pairs.add(
                    (
                        *sorted([canonical_ids[a], canonical_ids[b]], key=id_order),
                        float(similarity),
                    )
                )
    component_ids = [
        min((ids[i] for i in component), key=id_order) for component in components
    ]
    return (
        list(zip(ids, map(len, shingle_sets), component_ids, degrees, canonical_ids)),
        pairs,
    )


def make_near_duplicate_texts() -> list[str]:
    """Generate near-duplicates above and below the similarity thresholds.

    Includes a transitive chain, a large cluster, and texts that share a passage.
    """
    rng, texts = random.Random(2), []
    for size, n_variants in [(12, 8), (40, 8), (90, 40), (200, 8)]:
        base = words(rng, size)
        for _ in range(n_variants):
            variant = base[: size - rng.randint(0, size // 8)]
            for _ in range(rng.randint(0, 2)):
                variant[rng.randrange(len(variant))] = rng.choice(
                    ["the", *words(rng, 1)]
                )
            texts.append(variant)
    chain_words = words(rng, 200)
    shared_passage = words(rng, 60)
    texts += [chain_words[start : start + 60] for start in range(0, 60, 2)]
    texts += [shared_passage + words(rng, rng.randint(1, 40)) for _ in range(20)]
    texts += [rng.choices("ab", k=30) for _ in range(10)] + [texts[20]] * 60
    texts += [words(rng, 30) for _ in range(10)]
    rng.shuffle(texts)
    return [rng.choice([" ", "\n", "\t "]).join(tokens) for tokens in texts]


SETTINGS = {
    "usual": JoinSettings(),
    "tiny blocks": JoinSettings(width=3, similarity=0.9, block_sets=4),
    "loose": JoinSettings(width=2, similarity=0.5, n_orders=2, block_shingles=900),
}


@pytest.mark.parametrize("name", SETTINGS)
def test_classes_pairs_and_deduplication_match_brute_force(
    spark, without_broadcasts, side_by_side, name
):
    def check(name):
        rows = with_edge_case_rows(make_near_duplicate_texts())
        expected_classes, expected_pairs = brute_force_jaccard_join(
            rows, SETTINGS[name]
        )
        docs_df = make_text_df(spark, rows)
        join = JaccardJoin(docs_df, SETTINGS[name])
        assert len(expected_pairs) > 100
        assert to_multiset(join.classes()) == to_multiset(expected_classes)
        assert to_multiset(join.pairs()) == to_multiset(expected_pairs)

        deduplicated_df = join.deduplicated()
        assert deduplicated_df.columns == docs_df.columns
        expected_rows = {
            row
            for row, (doc_id, _, component_id, *_) in zip(rows, expected_classes)
            if doc_id == component_id
        }
        assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
            expected_rows
        )

    side_by_side(check)


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    def make_text(prefix, count, start=0):
        return " ".join(f"{prefix}{i}" for i in range(start, start + count))

    texts = [
        make_text("a", 100),
        make_text("a", 90),
        make_text("b", 100),
        make_text("b", 89),
        make_text("c", 150_000),
    ]
    texts += [
        make_text("c", 150_000, start=5),
        f"{make_text('c', 100_000)} {make_text('d', 50_000)}",
    ]
    join = JaccardJoin(
        make_text_df(spark, enumerate(texts)), JoinSettings(width=1, similarity=0.9)
    )
    actual = join.classes().orderBy("doc_id").collect()
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 4, 4, 6]


def test_dense_cluster_skips_pairwise_verification(spark, monkeypatch):
    def fail_if_called(tile, settings):
        raise AssertionError("no pair of the group should be verified")

    base = words(random.Random(4), 100)
    rows = [(i, " ".join([*base, f"end{i % 200}"])) for i in range(230)]
    join = JaccardJoin(
        make_text_df(spark, rows), JoinSettings(width=3, similarity=0.9, block_sets=8)
    )
    monkeypatch.setattr(jaccard, "_sum_links", fail_if_called)
    assert to_multiset(join.classes()) == to_multiset(
        [(i, 99, 0, 229, i % 200) for i in range(230)]
    )


def test_link_counts_are_exact_inside_and_outside_cluster_core(spark):
    base = [f"w{i}" for i in range(40)]
    texts = [base + [f"own{i}.{j}" for j in range(i % 10)] for i in range(1, 121)]
    rows = list(enumerate(" ".join(tokens) for tokens in texts + texts[:10]))
    settings = JoinSettings(width=1, similarity=0.8, block_sets=16)
    join = JaccardJoin(make_text_df(spark, rows), settings)
    assert to_multiset(join.classes()) == to_multiset(
        brute_force_jaccard_join(rows, settings)[0]
    )
    # The core contains the base text plus 12 variants each with 1, 2, 3 and 4 extra words.
    assert join._cores(Fraction(9, 10)).count() == 1 + 4 * 12


def test_pair_is_verified_only_if_prefixes_overlap_in_every_ordering():
    prefixes = [[[1], [2], [3]], [[1], [2], [3]], [[1], [2], [4]]]
    common_fields = {"low": 0, "high": 0, "block": 0, "size": 2, "shingles": [7, 8]}
    tile = pa.Table.from_pylist(
        [{**common_fields, "prefixes": row_prefixes} for row_prefixes in prefixes]
    )
    left, right, _ = jaccard._verify_candidate_pairs(tile, JoinSettings())
    assert (left.tolist(), right.tolist()) == ([0], [1])


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:]), *[(leaf, 50) for leaf in range(5, 30)], (70, 70)]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    )
    assert to_multiset(
        components_df.groupBy("parent").agg(F.count("*"))
    ) == to_multiset([(100, 39), (5, 25)])


@pytest.mark.parametrize("wrong", [{"width": 0}, {"similarity": 0}, {"n_orders": 0}])
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        JoinSettings(**wrong)


def test_similar_documents_match_sql_on_reference_data(spark, medium_dir):
    expected = run_sql(medium_dir, queries_sql.SIMILAR_DOCUMENTS)
    assert_same_rows(queries.similar_documents(spark, medium_dir), expected)
