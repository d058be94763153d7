"""A keyed merge-on-read table, stored in segments to support frequent small upserts."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators.layout import broadcast_if_small
from tillwise.sources import files
from tillwise.sources.stored import VersionedOutput, Workspace

# Minimum number of segments per compaction.
FAN_IN = 8


class MergedTable(VersionedOutput):
    """A merge-on-read table in which each upsert appends its rows as a new segment.

    Small segments are compacted once there are enough of them, and only if none is larger than
    the rest combined. This keeps write amplification logarithmic and the segment count low.
    """

    @classmethod
    def at(cls, workspace: Workspace, *names: str) -> "MergedTable":
        return cls(workspace.spark, workspace.locate(*names))

    def upsert(
        self,
        updates_df: DataFrame,
        key: Sequence[str],
        merge: Mapping[str, str],
        **metadata: Any,
    ) -> None:
        """Upsert rows. `merge` maps each column to the SQL aggregate that combines it per key.

        Each aggregate must be commutative and associative.
        """
        self._store(
            updates_df,
            key,
            merge,
            self.record()["segments"] if self.exists() else {},
            metadata,
        )

    def replace(
        self,
        rows: DataFrame,
        key: Sequence[str],
        merge: Mapping[str, str],
        **metadata: Any,
    ) -> None:
        """Overwrite the table with `rows`, aggregated by key as in `upsert`."""
        self._store(rows, key, merge, {}, metadata)

    def read(self) -> DataFrame:
        """Return the current merged row for each key."""
        manifest = self.record()
        return self._current(
            self._scan(list(manifest["segments"]), manifest["schema"]), manifest
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match `keys_df` on `week` and any other key columns it has.

        The week range is pushed down to the scan, and unmatched keys are dropped before merging.
        """
        manifest = self.record()
        min_week, max_week = keys_df.agg(F.min("week"), F.max("week")).first()
        df = self._scan(list(manifest["segments"]), manifest["schema"])
        df = df.filter(F.col("week").between(min_week, max_week))
        distinct_keys_df = broadcast_if_small(keys_df.distinct())
        return self._current(
            df.join(distinct_keys_df, keys_df.columns, "left_semi"), manifest
        )

    def _store(
        self,
        updates_df: DataFrame,
        key: Sequence[str],
        merge: Mapping[str, str],
        segments: Mapping[str, int],
        metadata: Mapping[str, Any],
    ) -> None:
        """Write a new segment, compact if needed, and commit.

        `segments` maps each existing segment directory to its size in bytes.
        """
        aggregated_df = _aggregate_by_key(updates_df, key, merge)
        schema = aggregated_df.schema.jsonValue()
        segments = {**segments, **self._write_segment(aggregated_df, key)}
        if to_compact := _select_segments_to_compact(segments):
            compacted = self._write_segment(
                _aggregate_by_key(self._scan(to_compact, schema), key, merge), key
            )
            segments = {
                name: segments[name] for name in segments if name not in to_compact
            } | compacted
        layout = {
            "schema": schema,
            "key": list(key),
            "merge": dict(merge),
            "segments": segments,
        }
        self._commit(
            version=files.generate_unique_name("segments"), **layout, **metadata
        )

    def _write_segment(self, rows: DataFrame, key: Sequence[str]) -> dict[str, int]:
        segment_name = files.generate_unique_name("data")
        rows.sortWithinPartitions(*key).write.parquet(self.locate(segment_name))
        return {
            segment_name: files.get_total_bytes(self.spark, self.locate(segment_name))
        }

    def _scan(self, segments: Sequence[str], schema: dict[str, Any]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(schema))
        return reader.parquet(*map(self.locate, segments))

    @staticmethod
    def _current(rows: DataFrame, manifest: Mapping[str, Any]) -> DataFrame:
        is_single_segment = len(manifest["segments"]) == 1
        return (
            rows
            if is_single_segment
            else _aggregate_by_key(rows, manifest["key"], manifest["merge"])
        )


def _aggregate_by_key(
    rows: DataFrame, key: Sequence[str], merge: Mapping[str, str]
) -> DataFrame:
    return rows.groupBy(*key).agg(
        *[F.expr(sql).alias(name) for name, sql in merge.items()]
    )


def _select_segments_to_compact(segments: Mapping[str, int]) -> list[str]:
    """Return as many of the smallest segments as possible with none over half their total size.

    Returns an empty list if fewer than `FAN_IN` segments qualify.
    """
    names_by_size = sorted(segments, key=segments.get)
    cumulative_sizes = list(accumulate(segments[name] for name in names_by_size))
    for count in range(len(names_by_size), FAN_IN - 1, -1):
        if 2 * segments[names_by_size[count - 1]] <= cumulative_sizes[count - 1]:
            return names_by_size[:count]
    return []
