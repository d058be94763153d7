"""A minimal perfect hash over byte strings, built with the hash-and-displace algorithm."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa

from tillwise.llm.batches import GOLDEN, Strings, lengths_to_offsets


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1, so that a lookup reads exactly one slot.

    Keys are hashed into n buckets. In descending order of size, each bucket gets the first seed that
    maps all its keys to free slots. Single-key buckets store a remaining slot directly, as `~slot`.
    """

    def __init__(self, keys: Sequence[bytes]):
        self.keys = Strings.of(pa.array(keys, pa.binary()))
        self.hashes = self.keys.hashes()
        if not keys or len(np.unique(self.hashes)) < len(keys):
            raise ValueError("a perfect hash needs at least one key, and no key twice")

        buckets = self._scaled(self.hashes)
        sizes = np.bincount(buckets, minlength=len(keys))
        keys_by_bucket = np.argsort(buckets)
        offsets = lengths_to_offsets(sizes)
        self.seeds = np.zeros(len(keys), np.int64)
        self.key_at = np.full(len(keys), -1, np.int64)
        for bucket in np.argsort(-sizes)[: np.count_nonzero(sizes > 1)]:
            key_indices = keys_by_bucket[offsets[bucket] : offsets[bucket + 1]]
            for seed in count():
                slots = self._displaced(self.hashes[key_indices], np.array([seed]))
                if self.key_at[slots].max() < 0 and len(set(slots.tolist())) == len(
                    key_indices
                ):
                    self.seeds[bucket], self.key_at[slots] = seed, key_indices
                    break
        free_slots = np.flatnonzero(self.key_at < 0)
        self.seeds[sizes == 1], self.key_at[free_slots] = (
            ~free_slots,
            keys_by_bucket[offsets[:-1][sizes == 1]],
        )

    def find(self, strings: Strings) -> np.ndarray:
        """Return each string's key index, or -1 if absent. Hash matches are verified byte by byte."""
        hashes = strings.hashes()
        seeds = self.seeds[self._scaled(hashes)]
        candidates = self.key_at[
            np.where(seeds < 0, ~seeds, self._displaced(hashes, seeds))
        ]
        is_match = (self.hashes[candidates] == hashes) & (
            self.keys.lengths[candidates] == strings.lengths
        )
        hits = np.flatnonzero(is_match)
        byte_mismatches = (
            strings.take(hits).content() != self.keys.take(candidates[hits]).content()
        )
        is_match[np.repeat(hits, strings.lengths[hits])[byte_mismatches]] = False
        return np.where(is_match, candidates, -1)

    def _scaled(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).astype(np.int64) * len(self.keys) >> 32

    def _displaced(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return self._scaled((hashes ^ seeds.astype(np.uint64) * GOLDEN) * GOLDEN)
