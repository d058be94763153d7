"""Near-duplicate detection for lines whose edit budget grows with their length.

A line with a budget of k edits has k + 1 disjoint segments, and any near-duplicate contains one of
them unchanged. For large k that segment can be at almost any offset, which produces too many probes
to shuffle. The lines themselves are shuffled instead: they are indexed in size-bounded blocks of
similar lengths, and each line probes the preceding blocks that contain a length within edit range.
Each pair is therefore compared once, in the shorter line's block, with no false negatives.

Each line probes more blocks as the corpus grows. Once the lengths within edit range span many
blocks, the number of block pairs grows quadratically. Each task processes one tile: an indexed block
plus the probe lines from a bounded number of other blocks. Tiles run in waves, and each wave frees
its shuffle files before the next starts, so disk usage grows at most linearly with the corpus.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import iter_chunks, lengths_to_offsets, concat_ranges
from tillwise.llm.frames import lookup, stored
from tillwise.llm.segments import EditBudgetFn, SegmentIndex
from tillwise.operators.layout import union_all

# Per-line overhead in a block, in addition to the line's text.
LINE_OVERHEAD_BYTES = 64

# Minimum number of blocks, even for a small corpus, and maximum number of probe blocks per tile.
MIN_BLOCKS, GUEST_BLOCKS = 24, 5

# A wave shuffles at most this multiple of the total size of all lines, plus one tile.
WAVE_SIZE = 1.5

# A block is indexed and self-joined in its first tile (SEARCHED), and only indexed in the others
# (HELD). Lines from other blocks probe that index (GUEST).
SEARCHED, HELD, GUEST = range(3)


def find_long_line_duplicates(
    occurrences: DataFrame,
    length_counts: DataFrame,
    budget: EditBudgetFn,
    block_chars: int,
) -> DataFrame:
    """Return the `place` of each `line` that is a near-duplicate of an earlier line.

    Each pair uses the edit budget of its shorter line. `length_counts` holds the `count` of
    occurrences for each `length`. The result may contain duplicate `place` values.
    """
    spark = occurrences.sparkSession
    histogram = length_counts.select("length", "count").toArrow().sort_by("length")
    if not histogram.num_rows:
        return spark.createDataFrame([], occurrences.select("place").schema)
    length_layout, assignments = plan_tiles(
        *(column.to_numpy() for column in histogram.columns), budget, block_chars
    )
    offset = F.col("start") + F.pmod(F.xxhash64("place"), F.col("extent"))
    lines = (
        occurrences.withColumn("length", F.length("line").cast("long"))
        .join(lookup(spark.createDataFrame(length_layout)), "length")
        .withColumn("home", F.floor(offset / F.col("block_size")))
    )
    return union_all(
        stored(_search_wave(lines, wave, budget))
        for wave in split_into_waves(assignments)
    )


def plan_tiles(
    lengths: np.ndarray, counts: np.ndarray, budget: EditBudgetFn, block_chars: int
) -> tuple[pa.Table, pa.Table]:
    """Lay out lines by length and return each `length`'s offset range and the tile assignments.

    Each assignment routes the lines of a `home` block, from its `shortest` length to the `longest`
    within edit range, to a `tile` with a given `role`. `load` is their estimated size in bytes.
    """
    offsets = lengths_to_offsets((lengths + LINE_OVERHEAD_BYTES) * counts)
    block_size = min(block_chars, offsets[-1] // MIN_BLOCKS + 1)
    starts = np.arange(0, offsets[-1], block_size)
    ends = np.minimum(starts + block_size, offsets[-1])
    min_lengths = lengths[np.searchsorted(offsets, starts, "right") - 1]
    max_lengths = lengths[np.searchsorted(offsets, ends) - 1]
    max_probe_lengths = max_lengths + budget(max_lengths)
    probe_ends = offsets[np.searchsorted(lengths, max_probe_lengths, "right")]

    blocks = np.arange(len(starts))
    n_probes = (probe_ends - 1) // block_size - blocks
    n_tiles = np.maximum(n_probes - 1, 0) // GUEST_BLOCKS + 1
    build_blocks = np.repeat(blocks, n_tiles)
    probed_blocks = np.repeat(blocks, n_probes)
    probe_tiles = (
        lengths_to_offsets(n_tiles)[probed_blocks]
        + concat_ranges(0, n_probes) // GUEST_BLOCKS
    )
    build_roles = np.where(concat_ranges(0, n_tiles), HELD, SEARCHED)
    targets = np.append(build_blocks, probed_blocks)
    sources = np.append(build_blocks, concat_ranges(blocks + 1, n_probes))
    length_layout = {
        "length": lengths,
        "start": offsets[:-1],
        "extent": np.diff(offsets),
        "block_size": np.full(len(lengths), block_size),
    }
    assignments = {
        "tile": np.append(np.arange(len(build_blocks)), probe_tiles),
        "role": np.append(build_roles, np.full(len(probed_blocks), GUEST)).astype(
            np.int8
        ),
        "home": sources,
        "shortest": min_lengths[sources],
        "longest": np.minimum(max_lengths[sources], max_probe_lengths[targets]),
        "load": np.minimum(ends[sources], probe_ends[targets]) - starts[sources],
    }
    return pa.table(length_layout), pa.table(assignments).sort_by("tile")


def split_into_waves(assignments: pa.Table) -> list[pa.Table]:
    """Split the `plan_tiles` assignments at tile boundaries into waves of roughly equal load."""
    tiles, loads, roles = (
        assignments[name].to_numpy() for name in ("tile", "load", "role")
    )
    load_offsets = lengths_to_offsets(loads)
    n_waves = ceil(load_offsets[-1] / (WAVE_SIZE * loads[roles == SEARCHED].sum()))
    wave_ids = load_offsets[np.searchsorted(tiles, tiles)] // ceil(
        load_offsets[-1] / n_waves
    )
    return [assignments.filter(wave_ids == wave_id) for wave_id in np.unique(wave_ids)]


def _search_wave(
    lines: DataFrame, assignments: pa.Table, budget: EditBudgetFn
) -> DataFrame:
    """Find near-duplicates in a wave of consecutive tiles, using one partition per tile."""
    tiles = assignments["tile"].to_numpy()
    min_length = assignments["shortest"].to_numpy().min()
    max_length = assignments["longest"].to_numpy().max()
    routes = lines.sparkSession.createDataFrame(
        assignments.select(["home", "longest", "tile", "role"])
    )
    tiled_lines = (
        lines.filter(F.col("length").between(int(min_length), int(max_length)))
        .join(lookup(routes), "home")
        .filter(F.col("length") <= F.col("longest"))
        .withColumn("tile", (F.col("tile") - int(tiles[0])).cast("int"))
        .select("tile", "role", "place", F.col("line").cast("binary"))
        .repartitionById(int(tiles[-1] - tiles[0]) + 1, "tile")
        .sortWithinPartitions("tile", "role")
    )
    return tiled_lines.mapInArrow(
        partial(_search_tiles, budget=budget), lines.select("place").schema
    )


def _search_tiles(
    batches: Iterable[pa.RecordBatch], budget: EditBudgetFn
) -> Iterator[pa.RecordBatch]:
    """Index each tile's own block, which sorts first, then stream the probe lines against it."""
    for _, tile_group in groupby(_split_by_tile_and_role(batches), itemgetter(0)):
        index = None
        for role, role_group in groupby(tile_group, itemgetter(1)):
            chunks = (
                (positions, list(texts))
                for (positions,), texts in iter_chunks(map(itemgetter(2), role_group))
            )
            if role != GUEST:
                index = SegmentIndex(chunks, budget)
                if role == SEARCHED:
                    index.meet_own_lines()
            elif index:
                yield from (
                    pa.record_batch({"place": index.meet(*chunk)}) for chunk in chunks
                )
        if index:
            yield pa.record_batch({"place": index.later_places()})


def _split_by_tile_and_role(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Slice the `place` and `line` columns of each batch wherever the tile or role changes."""
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        roles = batch["role"].to_numpy()
        boundaries = np.flatnonzero(
            np.diff(tiles, prepend=-1) | np.diff(roles, prepend=-1)
        )
        for start, end in pairwise([*boundaries, len(tiles)]):
            yield tiles[start], roles[start], batch.select(["place", "line"])[start:end]
