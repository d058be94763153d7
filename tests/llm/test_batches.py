import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwise.llm import batches
from tillwise.llm.batches import ALPHANUMERIC, NOT_BLANK, Strings
from tillwise.llm.perfect_hash import PerfectHash

TEXTS = st.lists(st.none() | st.text("aB9 \t\n,é😀\0", max_size=30), max_size=8)


def strings(values) -> Strings:
    return Strings.of(pa.array(values, pa.binary()))


@settings(database=None, deadline=None)
@given(
    TEXTS,
    st.sampled_from([(NOT_BLANK, rb"\S+"), (ALPHANUMERIC, rb"[0-9A-Za-z\x80-\xff]+")]),
)
def test_words_do_not_cross_text_boundaries(texts, char_class):
    lookup_table, pattern = char_class
    words, offsets = Strings.of(pa.array(["cut off", *texts], pa.string())[1:]).words(
        lookup_table
    )
    actual = [list(words)[start:end] for start, end in zip(offsets, offsets[1:])]
    assert actual == [re.findall(pattern, (text or "").encode()) for text in texts]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"12345678", b"abcdefgh"])).map(b"".join)
    )
)
def test_hashes_are_deterministic_and_do_not_collide(values):
    hashes = strings(values).hashes().tolist()
    assert len(set(zip(values, hashes))) == len(set(values)) == len(set(hashes))


def test_chunks_are_bounded_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 10)
    texts = ["abcd", None, "efghij", "k" * 50, "", "lm"]
    batch = pa.record_batch({"n": range(len(texts)), "text": texts})
    chunks = list(batches.iter_chunks([batch, batch.slice(0, 0)]))
    assert [row_ids.to_pylist() for (row_ids,), _ in chunks] == [[0, 1, 2], [3], [4, 5]]
    assert [text for _, chunk_texts in chunks for text in chunk_texts.decoded()] == [
        t or "" for t in texts
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.binary(max_size=12), min_size=1, unique=True),
    st.lists(st.binary(max_size=12)),
)
def test_perfect_hash_is_minimal_and_has_no_false_positives(keys, probes):
    index = PerfectHash(keys)
    assert sorted(index.key_at) == list(range(len(keys)))
    expected = [keys.index(value) if value in keys else -1 for value in keys + probes]
    assert index.find(strings(keys + probes)).tolist() == expected


@pytest.mark.parametrize("keys", [[], [b"a", b"a"]])
def test_perfect_hash_rejects_empty_or_duplicate_keys(keys):
    with pytest.raises(ValueError):
        PerfectHash(keys)
