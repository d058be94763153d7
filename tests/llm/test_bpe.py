import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_multiset,
    make_text_df,
    prose,
    read_rows,
    with_edge_case_rows,
)
from tillwise.llm import bpe, queries
from tillwise.llm.batches import Strings


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file()


@pytest.fixture(scope="module")
def expected_tokens(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def encode_with_new_encoder(vocabulary, text):
    _, (tokens,) = bpe._Encoder(vocabulary)(Strings.of(pa.array([text])))
    return tokens


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.text("ab", max_size=30),
)
def test_heap_merge_matches_naive_bpe(merges, text):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *merges])}
    parts = [char.encode() for char in text]
    while pairs := [
        (ranks[left + right], pos)
        for pos, (left, right) in enumerate(zip(parts, parts[1:]))
        if left + right in ranks
    ]:
        _, pos = min(pairs)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    assert bpe.merge_bytes(text.encode(), ranks) == [ranks[part] for part in parts]


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(pattern):
    ranks = {bytes([byte]): byte for byte in range(256)}
    all_chars = "".join(
        chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
    )
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    expected = bytes(encoding.encode_ordinary(all_chars)).decode()
    assert set(bpe.Vocabulary(ranks, pattern).split(all_chars)) == set(expected)


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, expected_tokens
):
    rng = random.Random(1)
    unicode_text = "".join(
        f"a{chr(code)}'s 1{chr(code)} {chr(code)}\n" for code in range(0x800)
    )
    rows = with_edge_case_rows(
        [prose(rng), unicode_text, prose(rng, 12_000), "ab" * 100_000]
    )
    result_df = bpe.decode(
        bpe.encode(make_text_df(spark, rows), vocabulary), vocabulary
    )
    tokens = {text: expected_tokens(text) for _, text in rows}
    expected = [
        (doc_id, len(tokens[t]) // 4, tokens[t], (t or "").encode())
        for doc_id, t in rows
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_merges_are_cached_across_tasks_per_vocabulary(monkeypatch):
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    ab_vocab, bc_vocab = (
        bpe.Vocabulary(byte_ranks | {pair: 256}) for pair in (b"ab", b"bc")
    )
    assert encode_with_new_encoder(ab_vocab, "abc") == bpe._pack_token_ids(
        [256, ord("c")]
    )
    assert encode_with_new_encoder(bc_vocab, "abc") == bpe._pack_token_ids(
        [ord("a"), 256]
    )
    monkeypatch.delattr(bpe, "merge_bytes")
    assert encode_with_new_encoder(bc_vocab, "abc") == bpe._pack_token_ids(
        [ord("a"), 256]
    )


def test_cache_eviction_does_not_change_token_ids(
    monkeypatch, vocabulary, expected_tokens
):
    cache = {}
    text = f"{prose(random.Random(2), 20)} zzqxjv"
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 8)
    monkeypatch.setattr(bpe, "_worker_memo", lambda digest: cache)
    assert encode_with_new_encoder(vocabulary, text) == expected_tokens(text)
    assert len(cache) <= 8 and b" zzqxjv" in cache


def test_malformed_tokens_decode_to_null(spark, vocabulary, expected_tokens):
    valid_tokens = expected_tokens("hello there")
    cases = [
        valid_tokens,
        None,
        valid_tokens[:-1],
        b"",
        valid_tokens + b"\xff\xff\xff\xff",
        valid_tokens,
    ]
    tokens_df = spark.createDataFrame(
        list(enumerate(cases)), "doc_id long, tokens binary"
    )
    actual = [
        row.decoded for row in bpe.decode(tokens_df.coalesce(1), vocabulary).collect()
    ]
    assert actual == [b"hello there", b"", None, b"", None, b"hello there"]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256"):
        bpe.Vocabulary({b"a": 0})


def test_token_digests_match_tiktoken_on_reference_data(
    spark, small_dir, expected_tokens
):
    expected = []
    for row in read_rows(small_dir, "documents"):
        tokens = expected_tokens(row["text"])
        digests = [
            sha256(content).hexdigest() for content in (tokens, row["text"].encode())
        ]
        expected.append((row["doc_id"], len(tokens) // 4, *digests))
    assert to_multiset(queries.token_digests(spark, small_dir)) == to_multiset(expected)
