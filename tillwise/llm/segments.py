"""Near-duplicate line matching for one tile of `long_lines`, run within a single task.

Candidate pairs must share a segment at a shift within their edit budget and have similar bigram
counts. These filters have no false negatives; the remaining pairs are verified by edit distance.
"""

from collections.abc import Callable, Iterable
from itertools import pairwise
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.batches import (
    CHUNK_BYTES,
    GOLDEN,
    LOW_BYTES,
    lengths_to_offsets,
    concat_ranges,
)
from tillwise.llm.edit_distance import Texts, batch_is_within_distance

EditBudgetFn = Callable[[np.ndarray], np.ndarray]
Pairs = tuple[np.ndarray, np.ndarray]

HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Size of a line's bigram sketch in bytes, and the number of candidate pairs per batch.
SKETCH_BYTES, PAIRS_AT_ONCE = 256, 2**16

# Small enough for a batch of hashes to fit in the CPU cache.
PROBE_BATCH_SIZE = 2**15

# A key is a hash with the line length packed into these low bits. Longer lengths are clamped.
LENGTH_MASK = 2**20 - 1


class _LineBlock:
    """A block of lines and their locations. `found` flags near-duplicates of an earlier line.

    `copies` flags known exact duplicates. These can be skipped as candidates, because any later
    line that matches a copy also matches the original.
    """

    def __init__(
        self, locations: pa.StructArray, texts: list[bytes], lengths: np.ndarray
    ):
        self.places = locations
        self.texts = texts
        self.lengths = lengths
        self.found, self.copies = np.zeros((2, len(texts)), bool)
        self._sketches = np.empty((len(texts), SKETCH_BYTES), np.int8)
        self._slots = np.full(len(texts), -1)
        self._n_sketched = 0

    def take(self, line_ids: np.ndarray) -> list[bytes]:
        return [self.texts[line_id] for line_id in line_ids.tolist()]

    def sketches(self, line_ids: np.ndarray) -> np.ndarray:
        """Return hashed bigram counts modulo 256. One edit changes them by at most 4 in L1 norm."""
        uncached = np.unique(line_ids[self._slots[line_ids] < 0])
        for chunk in _chunk_by_length(self.lengths[uncached]):
            codes, lengths = _to_code_points(self.take(uncached[chunk]))
            rows = np.repeat(
                np.arange(len(lengths), dtype=np.uint32) * SKETCH_BYTES, lengths
            )
            bins = rows[:-1] + (
                (codes[:-1] * HASH_MULTIPLIER + codes[1:]) * HASH_MULTIPLIER >> 24
            )
            counts = np.bincount(bins, minlength=len(lengths) * SKETCH_BYTES)
            counts[bins[lengths_to_offsets(lengths)[1:-1] - 1]] -= 1
            self._slots[uncached[chunk]] = slots = self._n_sketched + np.arange(
                len(lengths)
            )
            self._sketches[slots] = counts.astype(np.int8).reshape(-1, SKETCH_BYTES)
            self._n_sketched += len(lengths)
        return self._sketches[self._slots[line_ids]]


class SegmentIndex:
    """An inverted index of a block's line segments, sorted by hash and then by line length."""

    def __init__(
        self, chunks: Iterable[tuple[pa.StructArray, list[bytes]]], budget: EditBudgetFn
    ):
        locations, texts = zip(*chunks)
        texts = [text for chunk in texts for text in chunk]
        lengths = np.array([len(text.decode(errors="replace")) for text in texts])
        self.budget = budget
        self.lines = _LineBlock(pa.concat_arrays(locations), texts, lengths)
        self.width = int((lengths // (budget(lengths) + 1)).min())

        columns = [
            *map(np.concatenate, zip(*map(self._segments, _chunk_by_length(lengths))))
        ]
        order = np.argsort(columns[0], kind="stable")
        for column in columns:
            column[:] = column[order]
        self.keys, self.owners, self.firsts, self.lasts = columns
        bits = min(len(order).bit_length(), 22)
        self.shift = np.uint64(64 - bits)
        self.occupied = np.zeros(2**bits, np.uint32)
        np.bitwise_or.at(self.occupied, *self._marks(self.keys))

    def meet(self, locations: pa.StructArray, texts: list[bytes]) -> pa.StructArray:
        """Match the given lines against indexed lines of equal or shorter length.

        Returns the locations of the given lines that are near-duplicates of an earlier indexed
        line. Also flags indexed lines that are near-duplicates of an earlier given line.
        """
        codes, lengths = _to_code_points(texts)
        probe_block = _LineBlock(locations, texts, lengths)
        self._meet(probe_block, *self._probe(codes, lengths))
        return locations.filter(probe_block.found)

    def meet_own_lines(self) -> None:
        """Match the indexed lines against each other (self-join)."""
        offsets = lengths_to_offsets(self.budget(self.lines.lengths) + 1).astype(
            np.int32
        )
        # Skip segments indexed only once: at their own position they can only match their own line.
        is_boundary = np.ones(len(self.keys) + 1, bool)
        is_boundary[1:-1] = self.keys[1:] ^ self.keys[:-1] > LENGTH_MASK
        is_unique = np.zeros(offsets[-1], bool)
        is_unique[offsets[self.owners] + self.firsts] = (
            is_boundary[1:] & is_boundary[:-1]
        )
        for chunk in _chunk_by_length(self.lines.lengths):
            codes, lengths = _to_code_points(self.lines.texts[chunk])
            skipped = self._cuts(lengths)[2][
                is_unique[offsets[chunk.start] : offsets[chunk.stop]]
            ]
            line_ids, *rest = self._probe(codes, lengths, skipped)
            self._meet(self.lines, line_ids + chunk.start, *rest)

    def later_places(self) -> pa.StructArray:
        """Return the locations of indexed lines flagged so far as near-duplicates."""
        return self.lines.places.filter(self.lines.found)

    def _cuts(self, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split concatenated lines into segments; return each one's line id, ordinal and offset."""
        counts = self.budget(lengths) + 1
        line_ids = np.repeat(np.arange(len(counts)), counts)
        ordinals = concat_ranges(0, counts)
        starts = (
            lengths_to_offsets(lengths)[line_ids]
            + ordinals * lengths[line_ids] // counts[line_ids]
        )
        return line_ids, ordinals, starts

    def _segments(self, chunk: slice) -> tuple[np.ndarray, ...]:
        """Build a chunk's index entries: segment key, line id, and first and last ordinal."""
        codes, lengths = _to_code_points(self.lines.texts[chunk])
        line_ids, ordinals, starts = self._cuts(lengths)
        keys = _pack_keys(self._hashes(self._words(codes), starts), lengths[line_ids])
        return _aggregate_key_ranges(keys, line_ids + chunk.start, ordinals)

    def _probe(
        self,
        codes: np.ndarray,
        lengths: np.ndarray,
        skipped: np.ndarray | slice = slice(0),
    ) -> list[np.ndarray]:
        """Find the indexed segments that occur in the given lines, in index order.

        For each hit, returns the line id, the segment's first and last position in that line, and
        the range of index entries with a compatible line length.
        """
        words = self._words(codes)
        offsets = lengths_to_offsets(lengths)
        hits = np.empty(len(codes), bool)
        for begin in range(0, len(codes), PROBE_BATCH_SIZE):
            batch = words[begin : begin + PROBE_BATCH_SIZE + self.width].copy()
            buckets, masks = self._marks(
                self._hashes(batch, slice(len(batch) - self.width))
            )
            hits[begin : begin + PROBE_BATCH_SIZE] = (
                self.occupied.take(buckets) & masks == masks
            )
        hits[skipped] = False
        starts = np.flatnonzero(hits)
        line_ids = np.repeat(
            np.arange(len(lengths)), np.diff(np.searchsorted(starts, offsets))
        )
        keys = _pack_keys(self._hashes(words, starts), lengths[line_ids])
        keys, line_ids, first_pos, last_pos = _aggregate_key_ranges(
            keys, line_ids, starts - offsets[line_ids]
        )
        begins = np.searchsorted(
            self.keys, _pack_keys(keys, (lengths - self.budget(lengths))[line_ids])
        )
        matched = (begins < len(self.keys)) & (
            self.keys.take(begins, mode="clip") <= keys
        )
        ends = np.searchsorted(self.keys, keys[matched], "right")
        return [
            line_ids[matched],
            first_pos[matched],
            last_pos[matched],
            begins[matched],
            ends,
        ]

    def _meet(self, probe_block: _LineBlock, *probe_results: np.ndarray) -> None:
        line_ids, first_pos, last_pos, begins, ends = probe_results

        def filter_by_position(hits: np.ndarray, entries: np.ndarray) -> Pairs:
            """Keep pairs where segment i can match with at most i edits before it, the rest after.

            Every near-duplicate pair has at least one such unchanged segment.
            """
            probe_ids = line_ids[hits]
            indexed_ids = self.owners[entries]
            lengths = self.lines.lengths[indexed_ids]
            limits = self.budget(lengths)
            length_diff = probe_block.lengths[probe_ids] - lengths
            first = self.firsts[entries]
            last = self.lasts[entries]
            low = first * lengths // (limits + 1) + np.maximum(
                -first, length_diff - limits + first
            )
            high = last * lengths // (limits + 1) + np.minimum(
                last, length_diff + limits - last
            )
            in_range = (
                (length_diff <= limits)
                & (low <= last_pos[hits])
                & (first_pos[hits] <= high)
            )
            return probe_ids[in_range], indexed_ids[in_range]

        self._settle(
            probe_block, self.lines, line_ids, begins, ends, filter_by_position
        )

        # `begins` and `ends` are both sorted, so the hits covering an entry are also contiguous.
        disjoint_begins = np.maximum(begins, np.append(0, ends)[:-1])
        entries = concat_ranges(disjoint_begins, ends - disjoint_begins)
        entries = entries[~self.lines.found[self.owners[entries]]]
        self._settle(
            self.lines,
            probe_block,
            self.owners[entries],
            np.searchsorted(ends, entries, "right"),
            np.searchsorted(begins, entries, "right"),
            lambda rows, hits: filter_by_position(hits, entries[rows])[::-1],
        )

    def _settle(
        self,
        later: _LineBlock,
        earlier: _LineBlock,
        line_ids: np.ndarray,
        begins: np.ndarray,
        ends: np.ndarray,
        get_pairs: Callable[[np.ndarray, np.ndarray], Pairs],
    ) -> None:
        """Flag the lines in `later` that are near-duplicates of a preceding line in `earlier`.

        Each row has a line id and a range of candidates, which `get_pairs` maps to line id pairs.
        """
        # One match is enough to flag a line, so try candidates in growing batches and stop early.
        rows, offset, step = np.argsort(line_ids), 0, 2
        while len(
            rows := rows[
                (begins[rows] + offset < ends[rows]) & ~later.found[line_ids[rows]]
            ]
        ):
            counts = np.minimum(ends[rows] - begins[rows] - offset, step)
            for batch in _batch_by_candidate_count(line_ids[rows], counts):
                n_pending = counts[batch] * ~later.found[line_ids[rows[batch]]]
                candidates = concat_ranges(begins[rows[batch]] + offset, n_pending)
                ids, other_ids = _distinct_pairs(
                    *get_pairs(np.repeat(rows[batch], n_pending), candidates)
                )
                if len(ids):
                    self._verify(later, ids, earlier, other_ids)
            offset, step = offset + step, 16 * step

    def _verify(
        self,
        later: _LineBlock,
        ids: np.ndarray,
        earlier: _LineBlock,
        other_ids: np.ndarray,
    ) -> None:
        """Verify candidate pairs, starting with each later line's closest candidate by sketch."""
        in_order = _precedes(earlier.places.take(other_ids), later.places.take(ids))
        eligible = in_order & ~earlier.copies[other_ids]
        ids = ids[eligible]
        other_ids = other_ids[eligible]
        limits = self.budget(np.minimum(later.lengths[ids], earlier.lengths[other_ids]))
        sketch_dist = np.abs(later.sketches(ids) - earlier.sketches(other_ids)).view(
            np.uint8
        )
        sketch_dist = sketch_dist.sum(axis=1, dtype=np.uint16)
        same_sketch = np.flatnonzero(sketch_dist == 0)
        equal = np.fromiter(
            map(eq, later.take(ids[same_sketch]), earlier.take(other_ids[same_sketch])),
            bool,
        )
        later.found[ids[same_sketch[equal]]] = later.copies[ids[same_sketch[equal]]] = (
            True
        )

        pending = np.flatnonzero(sketch_dist <= 4 * limits)
        pending = pending[np.lexsort([sketch_dist[pending], ids[pending]])]
        step = 1
        while len(pending := pending[~later.found[ids[pending]]]):
            in_batch = (
                np.arange(len(pending)) - np.searchsorted(ids[pending], ids[pending])
                < step
            )
            batch = pending[in_batch]
            pending = pending[~in_batch]
            step = 32 * step
            for pairs in map(
                batch.__getitem__, _chunk_by_length(later.lengths[ids[batch]])
            ):
                texts = map(
                    _to_code_points,
                    [later.take(ids[pairs]), earlier.take(other_ids[pairs])],
                )
                later.found[
                    ids[pairs[batch_is_within_distance(*texts, limits[pairs])]]
                ] = True

    def _words(self, codes: np.ndarray) -> np.ndarray:
        """Pack the low bytes of the eight characters starting at each position into a uint64."""
        data = codes.astype(np.uint8).tobytes() + bytes(self.width + 8)
        return np.ndarray(len(codes) + self.width, "<u8", data, strides=(1,))

    def _hashes(self, words: np.ndarray, starts: np.ndarray | slice) -> np.ndarray:
        """Hash the `width` characters at each start offset. Only the high bits are well mixed."""
        hashes = (words[starts] & LOW_BYTES[min(self.width, 8)]) * GOLDEN
        for offset in range(self.width - 8, 0, -8):
            hashes ^= words[offset:][starts]
            hashes *= GOLDEN
        return hashes

    def _marks(self, hashes: np.ndarray) -> Pairs:
        """Return each hash's bucket in the `occupied` Bloom filter and its three-bit mask."""
        hash_bits = (hashes >> np.uint64(27)).astype(np.uint32)
        one = np.uint32(1)
        masks = (
            one << (hash_bits & 31)
            | one << (hash_bits >> 5 & 31)
            | one << (hash_bits >> 10 & 31)
        )
        return (hashes >> self.shift).view(np.int64), masks


def _chunk_by_length(lengths: np.ndarray) -> list[slice]:
    """Split lines into chunks of about `CHUNK_BYTES` characters."""
    return _group_slices(lengths_to_offsets(lengths)[:-1] // CHUNK_BYTES)


def _batch_by_candidate_count(line_ids: np.ndarray, counts: np.ndarray) -> list[slice]:
    """Split rows sorted by line id into batches with a bounded number of candidates.

    A line's rows mostly yield the same pairs, so they share a batch unless there are too many.
    """
    offsets = lengths_to_offsets(counts)[:-1]
    offsets_in_line = offsets - offsets[np.searchsorted(line_ids, line_ids)]
    return _group_slices(
        (offsets - offsets_in_line % (4 * PAIRS_AT_ONCE)) // PAIRS_AT_ONCE
    )


def _group_slices(labels: np.ndarray) -> list[slice]:
    starts = np.flatnonzero(np.diff(labels, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(labels)])]


def _to_code_points(texts: list[bytes]) -> Texts:
    """Decode texts into concatenated code points and per-text lengths."""
    decoded = [text.decode(errors="replace") for text in texts]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    return codes, np.fromiter(map(len, decoded), np.int64)


def _pack_keys(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return hashes & ~np.uint64(LENGTH_MASK) | np.minimum(lengths, LENGTH_MASK).astype(
        np.uint64
    )


def _aggregate_key_ranges(
    keys: np.ndarray, line_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each distinct (key, line id), sorted by key, with its first and last value.

    Values must be in ascending order within each line.
    """
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    line_ids = line_ids[order].astype(np.int32)
    values = values[order].astype(np.int32)
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = (keys[1:] != keys[:-1]) | (line_ids[1:] != line_ids[:-1])
    return (
        keys[is_boundary[:-1]],
        line_ids[is_boundary[:-1]],
        values[is_boundary[:-1]],
        values[is_boundary[1:]],
    )


def _precedes(
    left: pa.Array, right: pa.Array, tiebreak: np.ndarray | bool = False
) -> np.ndarray:
    """Return whether each left location sorts before the right one. Two null ids count as a tie."""
    if pa.types.is_struct(left.type):
        for fields in reversed([*zip(left.flatten(), right.flatten())]):
            tiebreak = _precedes(*fields, tiebreak)
        return tiebreak
    differs, less = (
        compare(left, right).fill_null(False).to_numpy(zero_copy_only=False)
        for compare in (pc.not_equal, pc.less)
    )
    return np.where(differs, less, tiebreak)


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> Pairs:
    """Sort and deduplicate pairs of 32-bit integers."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 2**32 - 1
