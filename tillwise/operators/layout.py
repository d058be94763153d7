"""Partitioning and join helpers, and running totals over groups too large for a single task."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import shuffle_width
from tillwise.sources import files
from tillwise.sources.clustered import BucketSpec
from tillwise.sources.scratch import materialize, create_scratch_directory

# Row limit for a broadcast table. Callers pass a few numeric columns, so this is a few megabytes.
BROADCAST_ROWS = 100_000

# Product-level tables don't grow with the number of shoppers, and a shuffle join would move entire
# feature rows, so they are broadcast up to tens of megabytes.
BROADCAST_CATALOGUE_ROWS = 1_000_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    return shuffle_width(rows.sparkSession)


def repartition_by_shopper(rows: DataFrame) -> DataFrame:
    """Repartition by shopper for downstream joins, aggregations and windows.

    Pass deduplicated rows only: each shopper's row count is then bounded by weeks x products,
    however many raw rows they have. The partition count is explicit because these rows are
    exploded downstream, which adaptive partition coalescing cannot anticipate.
    """
    return rows.repartition(get_shuffle_partitions(rows), "shopper")


def shopper_bucket_spec(rows: DataFrame) -> BucketSpec:
    """Return the bucket spec that matches `repartition_by_shopper`."""
    return BucketSpec("shopper", get_shuffle_partitions(rows))


def materialize_by_shopper(rows: DataFrame) -> DataFrame:
    """Write rows to shared scratch storage, bucketed by shopper, so readers avoid a shuffle."""
    spark = rows.sparkSession
    bucket_spec = shopper_bucket_spec(rows)
    path = files.join(create_scratch_directory(spark), "rows")
    bucket_spec.write(repartition_by_shopper(rows), path)
    return bucket_spec.read(spark, path, rows.schema)


def join_copartitioned(
    rows: DataFrame, nested_df: DataFrame, key: Sequence[str] = ("shopper",)
) -> DataFrame:
    """Left-join a table of arrays or maps, without a shuffle if both sides are co-partitioned.

    Spark underestimates the size of nested rows, so a sort-merge hint prevents a broadcast join.
    """
    return rows.join(nested_df.hint("merge"), list(key), "left")


def break_codegen_method(rows: DataFrame) -> DataFrame:
    """Return the same rows, forcing downstream operators into a separate generated method.

    Whole-stage codegen emits one Java method per stage, up to a generator. With wide rows that
    method can exceed the JVM's size limit for JIT compilation, and is then interpreted.
    """
    return rows.withColumn("once", F.explode(F.array(F.lit(0)))).drop("once")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Repartition after the union, not before: Spark 4.1 may plan around a partitioning that all
    inputs share and then fail to preserve it.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows for the duration of the context, for reuse by an iterative algorithm."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_if_small(table: DataFrame, max_rows: int | None = None) -> pa.Table | None:
    """Collect the table, or return None if it exceeds `max_rows` (default: `BROADCAST_ROWS`)."""
    limit = BROADCAST_ROWS if max_rows is None else max_rows
    local_table = table.limit(limit + 1).toArrow()
    return local_table if local_table.num_rows <= limit else None


def broadcast_if_small(table: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark the table for broadcast if it is small; otherwise return it as is for a shuffle join."""
    local_table = collect_if_small(table, max_rows)
    if local_table is None:
        return table
    return F.broadcast(table.sparkSession.createDataFrame(local_table, table.schema))


def join_group_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left-join `summary`, which has at most one row per `by` group, onto `rows`.

    With no grouping columns, the single summary row is added through a scalar subquery.
    """
    if by:
        return rows.join(summary, list(by), "left")
    summary_struct = summary.select(F.struct(*summary.columns)).scalar()
    return rows.withColumn("summary", summary_struct).select(*rows.columns, "summary.*")


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    value_columns: Sequence[str],
    small_groups: bool = False,
) -> DataFrame:
    """Add `<column>_before`, the sum over a group's preceding rows, and `<column>_total`.

    `order_by` must be unique within a group. Unless `small_groups` is set, no task has to process
    a whole group: rows are range-partitioned, each range is summed independently, and only the
    per-range totals are combined.
    """
    if small_groups:
        return _with_window_totals(rows, by, order_by, value_columns)

    if not by:
        single_group_df = with_running_totals(
            rows.withColumn("group", F.lit(0)), ["group"], order_by, value_columns
        )
        return single_group_df.drop("group")

    # Range boundaries are sampled, so materialize the result to give both readers the same ranges.
    partitioned_df = materialize(
        rows.repartitionByRange(
            get_shuffle_partitions(rows), *by, *order_by
        ).withColumn("range_id", F.spark_partition_id())
    )
    range_keys = [*by, "range_id"]
    range_sums = partitioned_df.groupBy(*range_keys).agg(
        *[F.sum(name).alias(f"{name}_range") for name in value_columns]
    )
    offsets = _with_window_totals(
        range_sums, by, ["range_id"], [f"{name}_range" for name in value_columns]
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = []
    for name in value_columns:
        preceding_sum = (
            F.col(f"{name}_range_before")
            + F.sum(name).over(running_window)
            - F.col(name)
        )
        totals.append(preceding_sum.alias(f"{name}_before"))
        totals.append(F.col(f"{name}_range_total").alias(f"{name}_total"))
    return partitioned_df.join(offsets, range_keys).select(*rows.columns, *totals)


def with_position(rows: DataFrame, key: str) -> DataFrame:
    """Add `position`, a zero-based row number ordered by the unique column `key`."""
    running_counts = with_running_totals(
        rows.withColumn("one", F.lit(1)), [], [key], ["one"]
    )
    return running_counts.select(*rows.columns, F.col("one_before").alias("position"))


def _with_window_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    value_columns: Sequence[str],
) -> DataFrame:
    group_window = Window.partitionBy(*by).orderBy(*order_by)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "*",
        *[
            (F.sum(name).over(running_window) - F.col(name)).alias(f"{name}_before")
            for name in value_columns
        ],
        *[
            F.sum(name).over(full_window).alias(f"{name}_total")
            for name in value_columns
        ],
    )
