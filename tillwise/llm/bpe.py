"""Byte-level BPE encoding and decoding with a two-tier lookup.

A minimal perfect hash resolves pre-tokens that match a vocabulary entry exactly. The rest are
merged from their bytes, using a linked list and a heap of candidate merges. Encoding and decoding
each take one pass with no shuffle. Only the vocabulary is serialized to the tasks.
"""

import base64
import hashlib
import os
import re
import struct
from collections.abc import Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tillwise.llm.batches import Strings, map_texts, lengths_to_offsets
from tillwise.llm.perfect_hash import PerfectHash

# Pre-tokenization pattern for the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"

# Letters and digits added after Unicode 16. The `regex` module recognizes them, but tiktoken
# treats them as symbols.
RECENT_CHARACTERS = (
    r"\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    r"\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    r"\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    r"\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    r"\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    r"\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    r"\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    r"\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff"
    r"\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f"
)
RECENT = re.compile(rf"[^\x00-\u0557](?<=[{RECENT_CHARACTERS}])")

TOKEN_ID = np.dtype("<u4")

# Limits for the per-worker cache of merged pre-tokens: maximum entries and maximum key size.
MEMO_ENTRIES, MEMO_KEY_BYTES = 500_000, 32


class Vocabulary:
    """A mapping of tokens to ranks. A rank is both the token ID and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self.index = PerfectHash(list(ranks))

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load one Base64 token and rank per line. Defaults to `RANK_FILE` in $TOKENIZER_DIR."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb"
        ) as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def split(self, text: str) -> list[str]:
        """Split text into pre-tokens, one per match of the pattern."""
        masked, n_masked = RECENT.subn("\ufffd", text)
        if n_masked or self.pattern.groups:
            return [
                text[slice(*match.span())] for match in self.pattern.finditer(masked)
            ]
        return self.pattern.findall(text, concurrent=False)


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document in full, returning `doc_id`, `n_tokens` and `tokens` per input row.

    `tokens` holds the token IDs as little-endian unsigned 32-bit integers, the format training jobs
    read. No special tokens are added. Null or empty text produces no tokens.
    """
    texts_df = documents.select("doc_id", "text")
    return map_texts(texts_df, _Encoder(vocabulary), "n_tokens long, tokens binary")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `tokens` to bytes, returning the columns of `encode` plus `decoded`.

    Null `tokens` are treated as empty. `decoded` is null if the tokens are truncated or contain an
    out-of-vocabulary ID.
    """
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown_id = max(id_to_token) + 1
    token_bytes = pa.array(
        [id_to_token.get(rank, b"") for rank in range(unknown_id + 1)],
        pa.large_binary(),
    )

    def decode_chunk(tokens: Strings) -> list:
        counts, remainders = np.divmod(tokens.lengths, TOKEN_ID.itemsize)
        complete_tokens = Strings(
            tokens.data, tokens.starts, tokens.lengths - remainders
        )
        ids = np.frombuffer(b"".join(complete_tokens), TOKEN_ID)
        pieces = Strings.of(token_bytes.take(np.minimum(ids, unknown_id)))
        offsets = lengths_to_offsets(counts)
        invalid_mask = remainders > 0
        invalid_mask[
            np.searchsorted(offsets, np.flatnonzero(pieces.lengths == 0), "right") - 1
        ] = True
        texts = [
            None if invalid else text
            for text, invalid in zip(_concat_pieces(pieces, offsets), invalid_mask)
        ]
        return [counts, list(tokens), texts]

    output_ddl = "n_tokens long, tokens binary, decoded binary"
    return map_texts(encoded_df.select("doc_id", "tokens"), decode_chunk, output_ddl)


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

    Each part is identified by the offset of its first byte. The heap uses lazy deletion: entries
    invalidated by a merge are skipped when popped, so the running time is O(n log n).
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, left, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(piece[left : left + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, left, end = heappop(heap)
        right = next_start[left]
        if next_start[right] != end:
            continue
        next_start[left], next_start[right], prev_start[end] = end, size, left
        if end < size and (rank := get_rank(piece[left : next_start[end]])) is not None:
            heappush(heap, (rank, left, next_start[end]))
        if left and (rank := get_rank(piece[prev_start[left] : end])) is not None:
            heappush(heap, (rank, prev_start[left], end))
    ids, left = [], 0
    while left < size:
        ids.append(ranks[piece[left : next_start[left]]])
        left = next_start[left]
    return ids


class _Encoder:
    """Encodes the texts of one task, looking up each distinct pre-token once per chunk."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.whole = pa.array(
            [_pack_token_ids([rank]) for rank in vocabulary.ranks.values()]
        )
        self.digest = hashlib.sha256(repr(vocabulary.ranks).encode()).digest()

    def __call__(self, texts: Strings) -> list:
        pieces = [self.vocabulary.split(text) for text in texts.decoded()]
        dict_encoded = pa.array(
            list(chain.from_iterable(pieces)), pa.string()
        ).dictionary_encode()
        distinct_pieces = Strings.of(dict_encoded.dictionary)

        entry_idx = self.vocabulary.index.find(distinct_pieces)
        misses = np.flatnonzero(entry_idx < 0)
        cache = _worker_memo(self.digest)
        merged = [
            cache.get(piece) or self._merge(piece, cache)
            for piece in distinct_pieces.take(misses)
        ]
        entry_idx[misses] = len(self.whole) + np.arange(len(misses))

        lookup_table = pa.concat_arrays([self.whole, pa.array(merged, pa.binary())])
        ids = Strings.of(lookup_table.take(entry_idx[dict_encoded.indices.to_numpy()]))
        tokens = _concat_pieces(
            ids, lengths_to_offsets([len(doc_pieces) for doc_pieces in pieces])
        )
        return [tokens.lengths // TOKEN_ID.itemsize, list(tokens)]

    def _merge(self, piece: bytes, cache: dict[bytes, bytes]) -> bytes:
        ids = _pack_token_ids(merge_bytes(piece, self.vocabulary.ranks))
        if len(cache) >= MEMO_ENTRIES:
            # Evict the newer half of the cache, since common words tend to appear early.
            while len(cache) > MEMO_ENTRIES // 2:
                cache.popitem()
        if len(piece) <= MEMO_KEY_BYTES:
            cache[piece] = ids
        return ids


@lru_cache(maxsize=1)
def _worker_memo(vocabulary_digest: bytes) -> dict[bytes, bytes]:
    """Return a vocabulary's cache of merged pre-tokens, reused across tasks in a Python worker."""
    return {}


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _concat_pieces(pieces: Strings, group_offsets: np.ndarray) -> Strings:
    """Concatenate the contiguous pieces between each pair of consecutive offsets."""
    byte_offsets = np.append(pieces.starts, len(pieces.data))[group_offsets]
    return Strings(pieces.data, byte_offsets[:-1], np.diff(byte_offsets))
