import random
from collections import defaultdict
from functools import cache
from hashlib import md5
from zlib import crc32

import pytest

from tests.llm.corpus import to_multiset, make_text_df, with_edge_case_rows
from tillwise.llm.sharding import RECORD_OVERHEAD, assign_shards, write_shards


def brute_force_min_capacity(sizes: list[int], n_shards: int) -> int:
    """Return the minimum size of the largest shard by trying every contiguous split."""

    @cache
    def min_capacity(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return sum(sizes[start:])
        split_points = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), min_capacity(end, remaining_shards - 1))
            for end in split_points
        )

    return min_capacity(0, n_shards)


@pytest.mark.parametrize(
    ("n_texts", "n_copies", "n_shards", "probes"),
    [
        (150, 0, 7, 4096),
        (150, 0, 5, 12),
        (80, 60, 6, 16),
        (3, 0, 24, 4096),
        (20, 0, 1, 4096),
    ],
)
def test_assignment_minimizes_largest_shard(
    spark, side_by_side, n_texts, n_copies, n_shards, probes
):
    def check_assignment(n_texts, n_copies, n_shards, probes):
        rng = random.Random(n_shards)
        texts = [f"{n}é" * int(40 * rng.paretovariate(1.5)) for n in range(n_texts)]
        rows = with_edge_case_rows(texts + ["copy " * 100] * n_copies)
        encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
        actual = assign_shards(make_text_df(spark, rows), n_shards, probes).collect()
        expected = [
            (doc_id, len(content) + RECORD_OVERHEAD, crc32(content))
            for doc_id, content in encoded_rows
        ]
        assert to_multiset(row[:3] for row in actual) == to_multiset(expected)

        size_by_hash = defaultdict(int)
        rows_by_shard = defaultdict(list)
        for _, content in encoded_rows:
            size_by_hash[md5(content).digest()] += len(content) + RECORD_OVERHEAD
        for row in actual:
            rows_by_shard[row.shard].append(row)
        assert sorted(rows_by_shard) == list(range(min(n_shards, len(size_by_hash))))
        assert len({(row.text_crc32, row.shard) for row in actual}) == len(size_by_hash)
        for shard_rows in rows_by_shard.values():
            assert sorted(row.slot for row in shard_rows) == list(
                range(len(shard_rows))
            )
        max_shard_size = max(
            sum(row.size for row in shard_rows) for shard_rows in rows_by_shard.values()
        )
        assert max_shard_size == brute_force_min_capacity(
            [size_by_hash[key] for key in sorted(size_by_hash)], n_shards
        )

    side_by_side(check_assignment)


def test_written_shards_preserve_rows_and_columns(spark, tmp_path):
    documents_df = make_text_df(
        spark, with_edge_case_rows([f"text {n}" * 90 for n in range(40)])
    )
    write_shards(documents_df, 3, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written_df.columns) == sorted(documents_df.columns)
    assert to_multiset(written_df.drop("shard", "slot")) == to_multiset(
        documents_df.drop("shard", "slot")
    )
    assignment_columns = ["doc_id", "shard", "slot"]
    assert to_multiset(written_df.select(assignment_columns)) == to_multiset(
        assign_shards(documents_df, 3).select(assignment_columns)
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(make_text_df(spark, []), 0)
