"""Split a corpus into shards using minimax contiguous partitioning.

Documents are sorted by text fingerprint, which shuffles the corpus and makes identical texts
adjacent, forming one atomic group. A binary search finds the smallest capacity at which greedy
packing fits all groups into the shards, and the sorted corpus is split within that capacity.

Group boundaries stay in a distributed table. Each pass collects a bounded number of them to narrow
down the split points, and the result is still exact.
"""

from bisect import bisect_left, bisect_right
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.frames import fingerprint, stored, text_or_empty
from tillwise.operators.layout import with_running_totals, with_position

# Per-document overhead in bytes, in addition to the text.
RECORD_OVERHEAD = 8

# Boundaries collected per search pass, subject to a minimum of one per unresolved range.
N_PROBES = 4096


def assign_shards(
    documents: DataFrame, n_shards: int, n_probes: int = N_PROBES
) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32`, `shard` and `slot` for each input row.

    `size` is the text's UTF-8 byte length plus `RECORD_OVERHEAD`; null text is treated as empty.
    Identical texts share a shard, and the largest shard is as small as any contiguous split allows.
    Slots are consecutive from 0 within each shard; duplicate rows each get their own. If there are
    fewer distinct texts than shards, the trailing shards are empty.
    """
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    assigned_df = _with_shard_assignment(documents, checksum, n_shards, n_probes)
    return assigned_df.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(documents: DataFrame, n_shards: int, output_dir: str) -> None:
    """Write full rows as Parquet to a new directory, partitioned into `shard=N` subdirectories.

    Files are sorted by `slot`. Any existing `shard` and `slot` columns are replaced.
    """
    row_struct = F.struct("*").alias("document")
    assigned_df = _with_shard_assignment(
        documents.drop("shard", "slot"), row_struct, n_shards, N_PROBES
    )
    output_df = assigned_df.select("document.*", "shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    output_df.write.partitionBy("shard").parquet(output_dir)


def _with_shard_assignment(
    documents: DataFrame, payload: Column, n_shards: int, n_probes: int
) -> DataFrame:
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    sized_df = documents.select(
        "doc_id",
        payload,
        fingerprint(text_or_empty()).alias("text_key"),
        (F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.lit(1).alias("rows"),
    )
    cumulative_df = stored(
        with_running_totals(
            stored(sized_df), [], ["text_key", "doc_id"], ["size", "rows"]
        )
    )
    index = _BoundaryIndex(cumulative_df, n_probes)
    split_points = _cuts(index, n_shards)
    while index.resolve_doubts():
        split_points = _cuts(index, n_shards)

    # List each shard under every fixed-width bin it overlaps. This turns the range join into an
    # equi-join with about two rows per shard.
    bin_size = index.total // n_shards + 1
    shard_bins = [
        (bin_id, shard, begin, end, index.rows_before[begin])
        for shard, (begin, end) in enumerate(pairwise(split_points))
        for bin_id in range(begin // bin_size, end // bin_size + 1)
    ]
    schema = "stretch long, shard int, begin long, end long, first_row long"
    shards_df = F.broadcast(documents.sparkSession.createDataFrame(shard_bins, schema))
    return (
        cumulative_df.withColumn("stretch", F.expr(f"size_before div {bin_size}"))
        .join(shards_df, "stretch")
        .filter("begin <= size_before AND size_before < end")
        .withColumn("slot", F.col("rows_before") - F.col("first_row"))
    )


class _BoundaryIndex:
    """A lazily loaded index of group boundaries: the byte offsets at which a shard may start.

    Between two loaded boundaries that aren't adjacent, lookups optimistically treat every offset as
    a boundary and record the range as unresolved in `doubts`. A plan that was computed without
    hitting an unresolved range is exact.
    """

    def __init__(self, cumulative_df: DataFrame, n_probes: int):
        groups_df = cumulative_df.groupBy("text_key").agg(
            F.min("size_before").alias("offset"),
            F.min("rows_before").alias("first_row"),
        )
        self.groups = stored(with_position(groups_df.drop("text_key"), "offset"))
        self.probes = n_probes
        self.total, n_rows = cumulative_df.select(
            "size_total", "rows_total"
        ).first() or (0, 0)
        self.groups_before = {0: 0, self.total: self.groups.count()}
        self.rows_before = {0: 0, self.total: n_rows}
        self.known = sorted(self.groups_before)
        self.doubts: set[tuple[int, int]] = set()

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest boundaries at or before, and at or after, `offset`."""
        offset = min(max(offset, 0), self.total)
        before = self.known[bisect_right(self.known, offset) - 1]
        after = self.known[bisect_left(self.known, offset)]
        first = self.groups_before[before]
        last = self.groups_before[after]
        if last - first <= 1:
            return before, after
        self.doubts.add((first, last))
        return offset, offset

    def resolve_doubts(self) -> bool:
        """Load evenly spaced boundaries in each unresolved range. Return False if none exist."""
        if not self.doubts:
            return False
        n_subranges = max(self.probes // len(self.doubts), 2)
        positions = []
        for first, last in self.doubts:
            step = -(-(last - first) // n_subranges)
            positions += range(first + step, last, step)
        sampled_df = self.groups.filter(
            f"position IN ({', '.join(map(str, positions))})"
        )
        for group in sampled_df.collect():
            self.groups_before[group.offset] = group.position
            self.rows_before[group.offset] = group.first_row
        self.known = sorted(self.groups_before)
        return True


def _cuts(index: _BoundaryIndex, n_shards: int) -> list[int]:
    """Compute the `n_shards + 1` byte offsets that delimit the shards."""

    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(n_shards):
            offset, _ = index.around(offset + capacity)
        return offset == index.total

    capacity = bisect_left(range(index.total + 1), True, key=is_feasible)
    # Optimistic boundaries only make packing easier, so a rejected capacity is truly infeasible.
    # Only the accepted capacity still needs to be confirmed.
    index.doubts.clear()

    # Greedy packing from the end gives a lower bound for each split point. Reserving one group for
    # each remaining shard gives an upper bound.
    lower_bounds = [index.total]
    upper_bounds = [index.total]
    for _ in range(n_shards - 1):
        lower_bounds.append(index.around(lower_bounds[-1] - capacity)[1])
        upper_bounds.append(index.around(upper_bounds[-1] - 1)[0])

    # Target an even split, capped at the greedy one, so that the last shards aren't underfilled.
    split_points = [0]
    for n_left in reversed(range(n_shards)):
        begin = split_points[-1]
        target = begin + (index.total - begin) // (n_left + 1)
        before, after = index.around(target)
        even = before if target - before < after - target else after
        (greedy, _), (_, min_end) = index.around(begin + capacity), index.around(
            begin + 1
        )
        split_points.append(
            max(min(even, greedy, upper_bounds[n_left]), lower_bounds[n_left], min_end)
        )
    return split_points
