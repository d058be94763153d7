"""Benchmark contamination detection using q-gram lemma filtering and banded alignment.

A passage of m characters that occurs with at most k edits retains at least `m + 1 - q * (k + 1)` of
its q-grams, all within k + 1 adjacent diagonals. Shared q-grams are therefore counted in
overlapping bands of diagonals, and only bands that reach this threshold are aligned. The filter
has no false negatives.

A passage starts at every character of a benchmark item. Adjacent passages are indexed together as
one segment, and are aligned individually only where their overlap is within the edit budget.

The corpus is not shuffled. The benchmark is sent to the tasks in blocks of bounded size, with one
corpus scan per block.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    Strings,
    iter_chunks,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from tillwise.llm.edit_distance import banded_align
from tillwise.llm.frames import lookup, row_key, stored
from tillwise.operators.layout import union_all, with_position

SPACE, GAP = ord(" "), 0
MULTIPLIER = np.uint32(0x9E3779B1)

# Batch sizes within a task: the approximate number of q-gram hits to count, and bands to align.
HITS_AT_ONCE, BANDS_AT_ONCE = 2**20, 2**12


@dataclass(frozen=True)
class DecontaminationSettings:
    """Settings for splitting benchmark items into passages and matching them.

    Every sliding window of `passage_chars` characters in an item is a passage. Shorter items and
    shorter lines of an item are also passages, unless they are below `min_chars` and would match by
    chance. A match may differ in up to `max_error_percent` of its characters, capped so that at
    least one q-gram stays intact. Each corpus scan searches for up to `block_passages` segments.
    """

    passage_chars: int = 100
    min_chars: int = 30
    max_error_percent: int = 10
    q: int = 8
    block_passages: int = 20_000

    def __post_init__(self) -> None:
        if not 1 <= self.q <= self.min_chars <= self.passage_chars:
            raise ValueError(
                "q, min_chars and passage_chars must be positive and ascending"
            )

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        return np.minimum(length * self.max_error_percent // 100, length // self.q - 1)


def find_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Find every document span that matches a passage of a benchmark item (`item_id`, `text`).

    Returns `doc_id`, `item_id`, `edits`, and the half-open span [`start`, `end`) in code points of
    the document text. `start` is accurate to within the number of edits. Texts are lowercased and
    each run of non-alphanumeric characters is collapsed to one space before comparison. Null and
    empty texts never match, and duplicate rows in either table count once.
    """
    return (
        _find_passage_matches(documents, benchmark, settings).drop("row_key").distinct()
    )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and `leaks` for each input row.

    `leaks` has one entry per item that `find_contaminated_spans` finds in the text: the `item_id`,
    and the minimum `start`, maximum `end` and minimum `edits` across its matching passages.
    """
    leak_struct = F.struct(
        "item_id",
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    )
    by_item = _find_passage_matches(documents, benchmark, settings).groupBy(
        "row_key", "item_id"
    )
    by_row = by_item.agg(leak_struct.alias("leak")).groupBy("row_key")
    leaks_df = by_row.agg(F.sort_array(F.collect_list("leak")).alias("leaks"))
    keys_df = documents.select("doc_id", row_key().alias("row_key"))
    leaks = F.coalesce("leaks", F.array())
    return keys_df.join(leaks_df.hint("merge"), "row_key", "left").select(
        "doc_id",
        F.isnotnull("leaks").alias("contaminated"),
        F.size(leaks).cast("long").alias("n_items"),
        leaks.alias("leaks"),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop the rows in which `find_contaminated_spans` finds a match, preserving all columns."""
    contaminated_df = lookup(
        _find_passage_matches(documents, benchmark, settings)
        .select("row_key")
        .distinct()
    )
    return documents.join(
        contaminated_df, row_key() == contaminated_df["row_key"], "left_anti"
    )


def _find_passage_matches(
    documents: DataFrame, benchmark: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    split_fn = partial(_split_into_segments, settings=settings)
    items_df = map_texts(
        benchmark.select("item_id", "text"), split_fn, "passages array<string>"
    )
    item_segments_df = stored(
        items_df.select("item_id", F.explode("passages").alias("passage")).distinct()
    )
    segments_df = stored(
        with_position(item_segments_df.select("passage").distinct(), "passage")
    )
    texts_df = documents.select(
        F.col("doc_id").cast("long"), row_key().alias("row_key"), "text"
    )

    def scan_block(block_start: int) -> DataFrame:
        in_block = F.col("position").between(
            block_start, block_start + settings.block_passages - 1
        )
        block = segments_df.filter(in_block).select("position", "passage").collect()
        search_fn = partial(
            _search_passages, block=[tuple(row) for row in block], settings=settings
        )
        schema = (
            "doc_id long, row_key long, position long, start long, end long, edits int"
        )
        return stored(texts_df.mapInArrow(search_fn, schema))

    matches_df = union_all(
        map(scan_block, range(0, max(segments_df.count(), 1), settings.block_passages))
    )
    item_lookup_df = lookup(
        item_segments_df.join(segments_df, "passage").select("position", "item_id")
    )
    columns = ["doc_id", "row_key", "item_id", "start", "end", "edits"]
    return matches_df.join(item_lookup_df, "position").select(*columns)


class _NormalizedTexts:
    """Texts as one array of normalized code points, each padded with sentinels that never match."""

    def __init__(self, texts: Strings, gap: int):
        decoded = texts.decoded()
        raw_codes = np.frombuffer(
            ("\0" * gap).join(["", *decoded, ""]).encode("utf-32-le"), "<u4"
        )
        self.lengths = np.array([len(text) for text in decoded], np.int64)
        gap_starts = lengths_to_offsets(self.lengths + gap)
        self.starts = gap_starts[:-1] + gap

        translation_table = np.bincount(raw_codes).astype(np.uint32)
        for code in np.flatnonzero(translation_table).tolist():
            translation_table[code] = (
                ord(chr(code).lower()[0]) if chr(code).isalnum() else SPACE
            )
        codes = translation_table.take(raw_codes)
        codes[concat_ranges(gap_starts, np.full(len(gap_starts), gap))] = GAP
        is_space = codes == SPACE
        self.origins = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
        self.codes = codes.take(self.origins)

    def strings(self) -> list[str]:
        joined = self.codes.astype("<u4").tobytes().decode("utf-32-le")
        bounds = np.searchsorted(
            self.origins, [self.starts, self.starts + self.lengths]
        )
        return [joined[start:end].strip() for start, end in bounds.T.tolist()]

    def locate(self, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """Map spans of the normalized codes to row indices and spans in the original texts."""
        raw_starts, midpoints, raw_ends = self.origins.take(
            [starts, (starts + ends) // 2, ends], mode="clip"
        )
        row_idx = np.searchsorted(self.starts, midpoints, "right") - 1
        return [
            row_idx,
            *np.clip(
                [raw_starts, raw_ends] - self.starts[row_idx], 0, self.lengths[row_idx]
            ),
        ]


def _split_into_segments(
    items: Strings, settings: DecontaminationSettings
) -> list[list[list[str]]]:
    """Split each item into segments so that every passage is fully contained in one of them."""
    size = settings.passage_chars
    stride = -(-settings.passage_chars // 2)

    def split_item(text: str) -> list[str]:
        parts = Strings.of(pa.array([text, *text.split("\n")]))
        item, *lines = _NormalizedTexts(parts, gap=1).strings()
        starts = range(0, len(item) - size + 1, stride)
        short_passages = [
            part for part in {item, *lines} if settings.min_chars <= len(part) < size
        ]
        return [
            item[start : start + size + stride - 1] for start in starts
        ] + short_passages

    return [[split_item(text) for text in items.decoded()]]


class _PassageIndex:
    """A q-gram hash index over a block of segments. Hash collisions can only inflate hit counts."""

    def __init__(self, segments: Sequence[str], settings: DecontaminationSettings):
        self.q = settings.q
        self.size = max(map(len, segments))
        self.lengths = np.array([len(segment) for segment in segments])
        self.codes = (
            np.array(segments, f"U{self.size}").view(np.uint32).reshape(-1, self.size)
        )
        self.widths = np.minimum(self.lengths, settings.passage_chars)
        self.budgets = settings.edit_budget(self.widths)
        self.needed = self.widths + 1 - self.q * (self.budgets + 1)
        # A band spans two adjacent strips of diagonals, so every alignment fits within one band.
        self.strip = max(int(self.budgets.max()), 1)

        counts = self.lengths - self.q + 1
        segment_ids = np.repeat(np.arange(len(segments)), counts)
        offsets = concat_ranges(0, counts)
        self.bits = min(len(segment_ids).bit_length() + 3, 22)
        buckets = self._cells(self.codes.ravel())[segment_ids * self.size + offsets]
        order = np.argsort(buckets)
        self.owners = segment_ids[order]
        self.offsets = offsets[order]
        self.bounds = lengths_to_offsets(
            np.bincount(buckets, minlength=2**self.bits)
        ).astype(np.int32)
        self.occupied = np.diff(self.bounds) > 0

    def matches(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield segment IDs, the text spans their passages match, and minimum edit distances."""
        for segment_ids, diagonals in self._bands(text):
            # An alignment may extend into the strip before its first shared q-gram.
            starts = diagonals - self.strip
            # Prefilter on the overlap of a segment's passages, which gives a lower bound on edits.
            max_offsets = (self.lengths - self.widths)[segment_ids]
            edits, _ = self._align(
                text,
                starts,
                segment_ids,
                max_offsets,
                self.widths[segment_ids] - max_offsets,
            )
            candidates = np.flatnonzero(edits <= self.budgets[segment_ids])
            bands = np.repeat(candidates, max_offsets[candidates] + 1)
            offsets = concat_ranges(0, max_offsets[candidates] + 1)
            candidate_ids = segment_ids[bands]
            edits, ends = self._align(
                text, starts[bands], candidate_ids, offsets, self.widths[candidate_ids]
            )
            is_match = edits <= self.budgets[candidate_ids]
            group_starts = np.flatnonzero(np.diff(bands[is_match], prepend=-1))
            matched_ids = candidate_ids[is_match][group_starts]
            ends = ends[is_match]
            span_starts = (
                np.minimum.reduceat(ends, group_starts) - self.widths[matched_ids]
            )
            spans = np.stack(
                [span_starts, np.maximum.reduceat(ends, group_starts)], axis=1
            )
            yield matched_ids, spans, np.minimum.reduceat(edits[is_match], group_starts)

    def _align(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        segment_ids: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Align a substring of each segment within its band. Return edit distances and ends."""
        results = np.zeros((2, len(starts)), np.int64)
        for batch_start in range(0, len(starts), BANDS_AT_ONCE):
            batch = slice(batch_start, batch_start + BANDS_AT_ONCE)
            pattern_starts = segment_ids[batch] * self.size + offsets[batch]
            patterns = self.codes.take(
                pattern_starts[:, None] + np.arange(lengths[batch].max()), mode="clip"
            )
            results[:, batch] = banded_align(
                patterns,
                lengths[batch],
                text,
                starts[batch] + offsets[batch],
                3 * self.strip,
            )
        return results

    def _bands(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the segment IDs and first diagonals of bands that reach the q-gram threshold."""
        buckets = self._cells(text)
        positions = np.flatnonzero(self.occupied.take(buckets))
        bucket_starts = self.bounds.take(buckets[positions])
        counts = self.bounds.take(buckets[positions] + 1) - bucket_starts
        n_strips = (len(text) + self.size) // self.strip + 2

        hit_offsets = lengths_to_offsets(counts)
        split_points = np.unique(
            np.searchsorted(
                hit_offsets, np.arange(0, hit_offsets[-1], HITS_AT_ONCE), "right"
            )
        )
        for start, end in pairwise([*(split_points - 1), len(positions)]):
            # Overlap batches by one segment plus its edit budget so that no match is split.
            batch = slice(
                start,
                np.searchsorted(positions, positions[end - 1] + self.size + self.strip),
            )
            entries = concat_ranges(bucket_starts[batch], counts[batch])
            diagonals = np.repeat(positions[batch], counts[batch]) - self.offsets.take(
                entries
            )
            keys = (
                self.owners.take(entries) * n_strips
                + (diagonals + self.size) // self.strip
            )
            keys, hit_counts = np.unique(keys, return_counts=True)
            hit_counts[:-1] += hit_counts[1:] * (np.diff(keys) == 1)
            segment_ids, strips = np.divmod(
                keys[hit_counts >= self.needed[keys // n_strips]], n_strips
            )
            yield segment_ids, strips * self.strip - self.size

    def _cells(self, codes: np.ndarray) -> np.ndarray:
        n_qgrams = max(len(codes) - self.q + 1, 0)
        hashes = np.zeros(n_qgrams, np.uint32)
        for offset in range(self.q):
            hashes += codes[offset : offset + n_qgrams]
            hashes *= MULTIPLIER
        return hashes >> np.uint32(32 - self.bits)


def _search_passages(
    batches: Iterable[pa.RecordBatch],
    block: Sequence[tuple[int, str]],
    settings: DecontaminationSettings,
) -> Iterator[pa.RecordBatch]:
    if not block:
        return
    positions, segments = zip(*block)
    positions = np.array(positions)
    index = _PassageIndex(segments, settings)
    column_names = ["doc_id", "row_key", "position", "start", "end", "edits"]
    for key_columns, texts in iter_chunks(batches):
        normalized = _NormalizedTexts(texts, gap=index.strip + 1)
        for segment_ids, spans, edits in index.matches(normalized.codes):
            row_idx, *span = normalized.locate(*spans.T)
            matched_keys = [column.take(row_idx) for column in key_columns]
            yield pa.record_batch(
                [*matched_keys, positions[segment_ids], *span, edits.astype(np.int32)],
                column_names,
            )
