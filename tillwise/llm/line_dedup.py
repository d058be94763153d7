"""Corpus-wide line deduplication, by exact match or bounded edit distance.

Near-duplicates are found with a segment-partition join (Li et al., 2011). If a line is split into
`max_edits + 1` segments, any line within `max_edits` contains one of them unchanged, at about the
same position. Segments are indexed by line length and segment number, and each line probes the
index with the few substrings that could be a segment of a line of equal or shorter length.

Exact duplicates are collapsed first, and the join shuffles hashes. Text is fetched only for
candidate lines, which are verified with banded bit-parallel edit distance. A segment shared by
many lines is split into bounded-size tiles, and pairs exist only within a tile's task.

This join handles short lines. Lines long enough for a larger edit budget use `long_lines`.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from math import ceil, inf
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import GOLDEN
from tillwise.llm.edit_distance import bounded_edit_distance
from tillwise.llm.frames import (
    fingerprint,
    let,
    lookup,
    row_key,
    document_sort_key,
    stored,
)
from tillwise.llm.long_lines import find_long_line_duplicates
from tillwise.operators.layout import get_shuffle_partitions

# Long lines with at most this many copies are joined without deduplication, to avoid shuffling all text.
LOW_DUPLICATE_THRESHOLD = 8


@dataclass(frozen=True)
class LineDedupSettings:
    """Lines are near-duplicates if both have at least `min_chars` and are within the edit budget.

    The budget is the larger of `max_edits` and `max_error_percent` of the shorter line's length.
    With `max_edits=0`, only exact duplicates match, regardless of length.

    Each side of a tile is limited to about `tile_lines` lines or `tile_chars` characters, and each
    block of long lines to about `block_chars`. These three settings only affect performance.
    """

    max_edits: int = 2
    min_chars: int = 20
    tile_lines: int = 2048
    tile_chars: int = 4_000_000
    max_error_percent: int = 5
    block_chars: int = 64_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_chars:
            raise ValueError("max_edits must be at least 0 and less than min_chars")
        if not 0 <= self.max_error_percent < 100:
            raise ValueError("max_error_percent must be at least 0 and less than 100")

    @property
    def long_chars(self) -> float:
        """The minimum line length at which the edit budget exceeds `max_edits`."""
        if not (self.max_edits and self.max_error_percent):
            return inf
        return max(
            self.min_chars, ceil(100 * (self.max_edits + 1) / self.max_error_percent)
        )

    def long_budget(self, lengths: np.ndarray) -> np.ndarray:
        return lengths * self.max_error_percent // 100


def dedup_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return `doc_id` and `text` with duplicate lines removed, one row per input row.

    Lines are split on '\\n' and ordered by `doc_id` (nulls last), then by position. A line is removed
    if it is an exact or near-duplicate of any earlier line in any document, even one that is itself
    removed. Edit distance is measured in code points. Blank lines are always kept, and null text
    stays null. Rows with the same ID and text count as one document and get the same result.

    `n_lines` is the original line count, `n_exact_lines` the number of exact duplicates removed,
    and `n_near_lines` the number of other lines removed.
    """
    marked = _mark_duplicate_lines(documents.select("doc_id", "text"), settings)
    text = F.col("document.text")
    return marked.select(
        "document.doc_id",
        _deduplicated_text().alias("text"),
        F.when(text != "", F.size(F.split(text, "\n")))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        F.coalesce("n_exact", F.lit(0)).cast("long").alias("n_exact_lines"),
        F.expr("bigint(coalesce(array_size(removed) - n_exact, 0))").alias(
            "n_near_lines"
        ),
    )


def remove_duplicate_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Deduplicate text as in `dedup_lines`, keeping all columns and dropping rows that become blank."""
    # The explode stops the optimizer from recomputing the text expression for the filter.
    deduped = _mark_duplicate_lines(documents, settings).withColumn(
        "text", F.explode(F.array(_deduplicated_text()))
    )
    retained = deduped.filter(F.isnull("removed") | _is_not_blank("text"))
    document = F.col("document").withField("text", F.col("text"))
    return retained.select(document.alias("document")).select("document.*")


def _mark_duplicate_lines(
    documents: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return each row as a `document` struct with its `removed` line numbers (null if none)."""
    occurrences = _explode_lines(documents)
    distinct_lines = stored(_aggregate_distinct_lines(occurrences, settings))
    short_duplicates = stored(
        _find_near_duplicate_short_lines(occurrences, distinct_lines, settings)
    )
    near_duplicates = short_duplicates.union(
        _find_near_duplicate_long_lines(occurrences, distinct_lines, settings)
    )
    near_duplicates = lookup(
        near_duplicates.distinct().withColumn("is_near", F.lit(True))
    )
    duplicates = distinct_lines.join(near_duplicates, "line_id", "left").filter(
        "copies > 1 OR is_near"
    )

    is_exact_duplicate = F.col("place") != F.col("first")
    removals = (
        occurrences.join(
            lookup(duplicates.select("line_key", "first", "is_near")), "line_key"
        )
        .filter(is_exact_duplicate | F.col("is_near"))
        .groupBy(F.col("place.row.row_key").alias("row_key"))
        .agg(
            F.sort_array(F.collect_set("place.number")).alias("removed"),
            F.size(
                F.collect_set(F.when(is_exact_duplicate, F.col("place.number")))
            ).alias("n_exact"),
        )
    )
    keyed = documents.select(
        row_key().alias("row_key"), F.struct("*").alias("document")
    )
    return keyed.join(stored(removals).hint("merge"), "row_key", "left")


def build_probe_plan(max_edits: int) -> list[tuple[int, int, int]]:
    """Return a line's index probes as (length difference, segment number, shift) tuples.

    Some unchanged segment i has at most i edits before it and `max_edits - i` after it, which
    bounds its shift from both sides. The first `max_edits + 1` probes are the line's own segments.
    """
    probes = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return sorted(probes, key=lambda probe: (probe[0], abs(probe[2])))


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank `line`, with its corpus position (`place`) and `line_key`."""
    rows = documents.select(document_sort_key().alias("row"), "text")
    lines = rows.select(
        "row", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    return lines.filter(_is_not_blank("line")).select(
        F.struct("row", "number").alias("place"),
        fingerprint(F.col("line")).alias("line_key"),
        "line",
    )


def _aggregate_distinct_lines(
    occurrences: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return each distinct line's first position, count and probe keys, without its text."""
    n_segments = settings.max_edits + 1

    def build_probe_key(length_diff: int, segment: int, shift: int) -> Column:
        target_length = f"(length - {length_diff})"
        start, end = (
            f"({target_length} * {boundary} div {n_segments})"
            for boundary in (segment, segment + 1)
        )
        substring = f"substring(line, int({start} + {shift} + 1), int({end} - {start}))"
        return F.expr(f"xxhash64({target_length}, {segment}, {substring})")

    probe_keys = F.array(
        *[build_probe_key(*probe) for probe in build_probe_plan(settings.max_edits)]
    )
    max_length = settings.long_chars - 1 + settings.max_edits
    return (
        occurrences.withColumn("length", F.length("line").cast("long"))
        .withColumn(
            "keys",
            F.when(F.col("length").between(settings.min_chars, max_length), probe_keys),
        )
        .groupBy("line_key", "length")
        .agg(
            F.min("place").alias("first"),
            F.count("*").alias("copies"),
            F.first("keys").alias("keys"),
        )
        .withColumn("line_id", F.monotonically_increasing_id())
    )


def _find_candidate_keys(
    distinct_lines: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return join keys shared by different lines: `key`, `line_id` and `indexed` (false for probes)."""
    segments = F.explode(F.slice("keys", 1, settings.max_edits + 1)).alias("key")
    index = distinct_lines.select("line_id", segments).groupBy("key")
    index = stored(
        index.agg(F.min("line_id").alias("holder"), F.count("*").alias("n_holders"))
    )
    probes = distinct_lines.select(
        "line_id", F.posexplode("keys").alias("probe", "key")
    )
    hits = probes.join(index, "key").filter("n_holders > 1 OR line_id <> holder")

    # A line's probes include its own segments, so the hits cover every line indexed under a key.
    indexed_line_id = F.when(F.col("probe") <= settings.max_edits, F.col("line_id"))
    sides = F.posexplode(F.array("line_id", indexed_line_id.otherwise(F.col("holder"))))
    candidates = hits.select("key", sides.alias("side", "line_id"))
    return candidates.select(
        "key", "line_id", (F.col("side") == 1).alias("indexed")
    ).distinct()


def _find_near_duplicate_short_lines(
    occurrences: DataFrame, distinct_lines: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return the `line_id` of each short line that is a near-duplicate of an earlier line."""
    candidate_keys = stored(_find_candidate_keys(distinct_lines, settings))
    candidate_lines = distinct_lines.join(
        candidate_keys.select("line_id").distinct(), "line_id"
    )
    first_positions = lookup(
        candidate_lines.select("line_id", "first.row.row_key", "first.number")
    )
    texts = (
        occurrences.select("place", "place.row.row_key", "place.number", "line")
        .join(first_positions, ["row_key", "number"])
        .dropDuplicates(["line_id"])
        .select("line_id", "place", "line")
    )
    candidates = stored(candidate_keys.join(texts.hint("merge"), "line_id"))

    def count_buckets(side: Column) -> Column:
        n_chars = F.sum(F.when(side, F.length("line")))
        load = F.greatest(
            F.count_if(side) / settings.tile_lines, n_chars / settings.tile_chars
        )
        return F.ceil(load)

    def assign_buckets(side: Column, count_column: str) -> Column:
        hash_bucket = F.array(F.pmod(F.xxhash64("line_id"), F.col(count_column)))
        return F.explode(
            F.when(side, hash_bucket).otherwise(
                F.sequence(F.lit(0), F.col(count_column) - 1)
            )
        )

    is_indexed = F.col("indexed")
    grid_sizes = candidates.groupBy("key").agg(
        count_buckets(is_indexed).alias("m"), count_buckets(~is_indexed).alias("n")
    )
    tiles = (
        candidates.join(lookup(grid_sizes.filter("m * n > 1")), "key", "left")
        .fillna(1, ["m", "n"])
        .withColumn("i", assign_buckets(is_indexed, "m"))
        .withColumn("j", assign_buckets(~is_indexed, "n"))
        .withColumn("tile", F.xxhash64("key", "i", "j"))
        .repartition(get_shuffle_partitions(candidates), "tile")
        .sortWithinPartitions("tile", "place")
        .select("tile", "line_id", "indexed", F.col("line").cast("binary"))
    )
    verify = partial(_verify_tiles, max_edits=settings.max_edits)
    return tiles.mapInArrow(verify, "line_id long").distinct()


def _find_near_duplicate_long_lines(
    occurrences: DataFrame, distinct_lines: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return the `line_id` of each long line that is a near-duplicate of an earlier long line."""
    long_lines = distinct_lines.filter(F.col("length") >= settings.long_chars)
    is_frequent = F.col("copies") > LOW_DUPLICATE_THRESHOLD
    frequent_lines = lookup(long_lines.filter(is_frequent).select("line_key", "first"))
    candidates = (
        occurrences.filter(F.length("line") >= settings.long_chars)
        .join(frequent_lines, "line_key", "left")
        .filter(F.isnull("first") | (F.col("place") == F.col("first")))
    )
    candidate_count = F.sum(F.when(is_frequent, 1).otherwise(F.col("copies")))
    length_counts = long_lines.groupBy("length").agg(candidate_count.alias("count"))
    duplicates = find_long_line_duplicates(
        candidates, length_counts, settings.long_budget, settings.block_chars
    )
    return long_lines.join(
        lookup(duplicates), F.col("first") == F.col("place"), "left_semi"
    ).select("line_id")


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    for _, tile in groupby(rows, itemgetter(0)):
        _, line_ids, is_indexed, lines = zip(*tile)
        if duplicate_ids := list(
            _find_duplicates_in_tile(
                np.array(line_ids), np.array(is_indexed), lines, max_edits
            )
        ):
            yield pa.record_batch({"line_id": pa.array(duplicate_ids, pa.int64())})


def _find_duplicates_in_tile(
    line_ids: np.ndarray, is_indexed: np.ndarray, lines: Iterable[bytes], max_edits: int
) -> Iterator[int]:
    """Yield IDs of near-duplicates of an earlier line on the other join side, given corpus order."""
    texts = (line.decode(errors="replace") for line in lines)
    code_points = [np.frombuffer(text.encode("utf-32-le"), "<u4") for text in texts]
    parities = np.array([_bigram_parity(line) for line in code_points], np.uint64)
    for i, line in enumerate(code_points):
        parity_filter = np.bitwise_count(parities[:i] ^ parities[i]) <= 4 * max_edits
        candidates = (
            parity_filter
            & (is_indexed[:i] != is_indexed[i])
            & (line_ids[:i] != line_ids[i])
        ).nonzero()[0]
        if any(
            bounded_edit_distance(code_points[j], line, max_edits) <= max_edits
            for j in candidates
        ):
            yield line_ids[i]


def _bigram_parity(code_points: np.ndarray) -> np.uint64:
    """Return a 64-bit signature where each bigram flips one bit, so an edit flips at most four.

    Shared bigrams cancel out when two signatures are XORed, which makes this a cheap prefilter for
    the many lines generated from one template.
    """
    bigram_hashes = (code_points[:-1] * GOLDEN + code_points[1:]) * GOLDEN
    return np.bitwise_xor.reduce(np.uint64(1) << (bigram_hashes >> np.uint64(58)))


def _deduplicated_text() -> Column:
    """Return a marked document's text without the lines listed in `removed`."""
    text = F.col("document.text")

    def join_retained_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(F.transform(line_numbers, lambda i: lines[i]), "\n")

    return F.when(F.isnull("removed"), text).otherwise(
        let(F.split(text, "\n"), join_retained_lines)
    )


def _is_not_blank(column: str) -> Column:
    return F.ltrim(column, F.lit(" \t\n\v\f\r")) != ""
