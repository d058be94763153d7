"""Dimension tables, such as products or categories, used to densify sparse data."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.values import range_array, coalesce_empty_array
from tillwise.operators.layout import (
    repartition_by_shopper,
    collect_if_small,
    join_copartitioned,
    with_position,
)
from tillwise.sources.scratch import materialize


@dataclass(frozen=True)
class Dimension:
    """A dimension table of known size, with a zero-based `position` index ordered by `key`.

    Dense rows are generated from the positions within the task that already holds the sparse
    data, which avoids shuffling them.
    """

    key: str
    rows: DataFrame
    size: int
    # Driver-side copy of the rows, if the table is small enough to broadcast.
    local: pa.Table | None

    @classmethod
    def of(cls, df: DataFrame, key: str) -> Self:
        """Index a table with unique keys. Joins broadcast it if small and shuffle it otherwise."""
        local_table = collect_if_small(df)
        if local_table is not None:
            return cls.of_local(df.sparkSession, local_table, key)
        indexed_df = materialize(with_position(df, key))
        return cls(key, indexed_df, indexed_df.count(), None)

    @classmethod
    def of_local(cls, spark: SparkSession, table: pa.Table, key: str) -> Self:
        positions = pa.array(range(table.num_rows), pa.int64())
        indexed_table = table.sort_by(key).append_column("position", positions)
        return cls(
            key, spark.createDataFrame(indexed_table), table.num_rows, indexed_table
        )

    @property
    def is_small(self) -> bool:
        return self.local is not None

    def lookup(self, *columns: str) -> DataFrame:
        """Select `columns` (default: all) for a join, with a broadcast hint if small."""
        lookup_df = self.rows.select(*columns) if columns else self.rows
        return F.broadcast(lookup_df) if self.is_small else lookup_df

    def label(self, df: DataFrame, *columns: str, how: str = "left") -> DataFrame:
        """Join the given dimension columns onto `df`; `how='inner'` drops unmatched rows."""
        return df.join(self.lookup(self.key, *columns), self.key, how)

    def complete(
        self, sparse_df: DataFrame, by: Sequence[str], groups: DataFrame | None = None
    ) -> DataFrame:
        """Densify an aggregate to one row per `by` group and member, filling with nulls.

        `groups` specifies the groups to fill, and its columns are included in the result. It
        defaults to the groups in `sparse_df`, including those with no matching member.
        """
        value_columns = [
            name for name in sparse_df.columns if name not in (*by, self.key)
        ]
        entry = F.when(
            F.col("position").isNotNull(), F.struct("position", *value_columns)
        )
        grouped_df = (
            self.label(sparse_df, "position")
            .groupBy(*by)
            .agg(F.collect_list(entry).alias("own"))
        )
        if groups is not None:
            grouped_df = join_copartitioned(groups, grouped_df, by)

        # A group's existing members come first, so `arrays_zip` pads the missing ones with nulls.
        entries = coalesce_empty_array("own")
        positions = F.array_union(entries["position"], range_array(self.size)).alias(
            "position"
        )
        group_columns = grouped_df.drop("own").columns
        return (
            grouped_df.select(
                *group_columns, F.inline(F.arrays_zip(positions, entries.alias("own")))
            )
            .select(
                *group_columns,
                "position",
                *[F.col("own")[name].alias(name) for name in value_columns]
            )
            .join(self.lookup(), "position")
            .select(*group_columns, *self.rows.drop("position").columns, *value_columns)
        )

    def summarize(
        self, events: DataFrame, shoppers: DataFrame, *aggregates: Column
    ) -> DataFrame:
        """Aggregate events to one row per listed shopper and member, with nulls if no events match.

        The result is partitioned by shopper.
        """
        matched_events = repartition_by_shopper(self.label(events, how="inner"))
        sparse_df = matched_events.groupBy("shopper", self.key).agg(*aggregates)
        return self.complete(sparse_df, ["shopper"], repartition_by_shopper(shoppers))
