"""Class balancing by negative downsampling.

Every cell with a purchase or coupon is kept, and an equal number of the remaining cells (the
negatives) is sampled. Each group's sample size is allocated to its shoppers in proportion to their
negatives. All randomness comes from hashing the seed and the keys, so the sample is deterministic
across task retries and repartitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.columns import KEY_COLUMNS
from tillwise.config import SEED
from tillwise.functions.periods import week_index, integer_div
from tillwise.functions.values import coalesce_empty_array, coalesce_zero
from tillwise.operators.catalogue import Catalogue
from tillwise.operators.grid import Grid
from tillwise.operators.layout import (
    join_group_summary,
    broadcast_if_small,
    join_copartitioned,
    with_running_totals,
)
from tillwise.operators.split import Split
from tillwise.operators.timeline import Timelines
from tillwise.sources.scratch import materialize

# For chunks of up to this many shoppers, quotas are allocated within a single window partition.
WINDOW_SAMPLING_MAX_SHOPPERS = 100_000

# Number of hash buckets used to apply a sampling rate.
SAMPLING_RATE_RESOLUTION = 2**48


@dataclass(frozen=True)
class Draw:
    """Negative sampling configuration.

    Attributes:
        by: Grouping columns. Each group is balanced independently. If empty, all rows form one
            group.
        small_groups: Whether each group is known to have few enough shoppers for a single task.
        seed: Random seed. The same seed selects the same rows.
    """

    by: Sequence[str] = ()
    small_groups: bool = False
    seed: int = SEED

    @classmethod
    def within(cls, split: Split, seed: int = SEED) -> "Draw":
        """Configure sampling per chunk of the split, or over all shoppers if it has no chunks."""
        has_small_chunks = (
            split.chunk_size is not None
            and split.chunk_size <= WINDOW_SAMPLING_MAX_SHOPPERS
        )
        return cls(split.scope, has_small_chunks, seed)

    @property
    def stratum(self) -> list[str]:
        return [*self.by, "shopper"]


def is_purchased_or_offered() -> Column:
    return (F.col("target") == 1) | (F.col("coupon") == "Yes")


def with_negative_quota(strata: DataFrame, config: Draw) -> DataFrame:
    """Add the `quota` of negatives to sample, given each shopper's `kept` and `negatives` counts.

    A group samples as many negatives as it has kept rows, or all of them if it has fewer. Quotas
    are allocated by the largest remainder method, with ties going to the lowest shopper ids.
    """
    group_aggs = {"pool": F.sum("negatives"), "all_kept": F.sum("kept")}
    if config.small_groups:
        group_window = Window.partitionBy(*config.by)
        strata_with_totals = strata.withColumns(
            {name: total.over(group_window) for name, total in group_aggs.items()}
        )
    else:
        materialized_df = materialize(strata)
        totals = materialized_df.groupBy(*config.by).agg(
            *[total.alias(name) for name, total in group_aggs.items()]
        )
        strata_with_totals = join_group_summary(
            materialized_df,
            broadcast_if_small(totals) if config.by else totals,
            config.by,
        )

    # Cast to decimal because the product of two row counts can overflow 64 bits.
    numerator = F.col("negatives").cast("decimal(18, 0)") * F.least("all_kept", "pool")
    denominator = F.greatest("pool", F.lit(1))
    shares = strata_with_totals.withColumns(
        {
            "share": integer_div(numerator, denominator),
            "remainder": (numerator % denominator).cast("long"),
            "one": F.lit(1),
        }
    )
    order_by = [F.desc("remainder"), "shopper"]
    ranked_df = with_running_totals(
        shares, config.by, order_by, ["one", "share"], config.small_groups
    )
    n_unallocated = F.least("all_kept", "pool") - F.col("share_total")
    quota = F.col("share") + (F.col("one_before") < n_unallocated).cast("long")
    return ranked_df.select(*strata.columns, quota.alias("quota"))


def compute_grid_quotas(
    activity: DataFrame, roster: DataFrame, catalogue: Catalogue, config: Draw
) -> DataFrame:
    """Compute `kept`, `negatives` and `quota` for each roster row's grid of `weeks` by products."""
    weekly_counts = (
        catalogue.label(activity, how="inner").groupBy("shopper", "week").count()
    )
    n_kept = coalesce_zero(
        F.sum(F.when(week_index(F.col("weeks")) >= 0, F.col("count")))
    )
    n_cells = F.max(F.size("weeks")).cast("long") * catalogue.size
    strata = (
        roster.join(weekly_counts, "shopper", "left")
        .groupBy(*config.stratum)
        .agg(n_kept.alias("kept"), (n_cells - n_kept).alias("negatives"))
    )
    return with_negative_quota(strata, config)


def sample_negatives(
    activity: DataFrame,
    roster: DataFrame,
    catalogue: Catalogue,
    config: Draw,
    key_cols: Sequence[str] = ("shopper",),
) -> Timelines:
    """Build the roster's timelines, each with its quota of empty cells sampled into `negatives`.

    Uses rejection sampling instead of building the dense grid: random cell ids are generated, and
    duplicates and event cells are rejected, so the cost scales with the sample size. If too few
    remain, as for a shopper who bought nearly everything, the sample is taken from a random
    permutation of all empty cells instead.
    """
    timelines = Timelines.of(activity, roster, catalogue, key_cols)
    n_cells = timelines.n_cells
    quota = F.col("quota").cast("int")
    salt = F.col("salt")
    candidate_cells = F.transform(
        F.sequence(F.lit(0), 2 * quota + 16),
        lambda n: F.pmod(F.xxhash64(salt, n), n_cells),
    )
    empty_cells = F.array_except(F.sequence(F.lit(0), n_cells - 1), "events.cell")
    hashed_cells = F.transform(
        empty_cells,
        lambda cell: F.struct(F.xxhash64(cell, salt).alias("lot"), cell.alias("cell")),
    )
    shuffled_cells = F.when(F.size("hits") >= quota, F.col("hits")).otherwise(
        F.sort_array(hashed_cells)["cell"]
    )
    quotas = compute_grid_quotas(activity, roster, catalogue, config).select(
        *key_cols, "quota"
    )
    return timelines.with_rows(
        join_copartitioned(timelines.rows, quotas, key_cols)
        .withColumn("salt", F.xxhash64(F.lit(config.seed), *key_cols))
        .withColumn(
            "hits",
            coalesce_empty_array(
                F.when(quota > 0, F.array_except(candidate_cells, "events.cell"))
            ),
        )
        .withColumn("negatives", F.slice(shuffled_cells, 1, quota))
    )


def build_sampled_cells(timelines: Timelines) -> DataFrame:
    """Return the balanced sample: all events plus the cells selected by `sample_negatives`.

    Each shopper's cells are ordered by week, so values shared within a week benefit from
    run-length encoding.
    """
    return timelines.cells(F.col("events"), F.col("negatives"), in_order=True)


def downsample_by_week(activity: DataFrame, grid: Grid, seed: int = SEED) -> DataFrame:
    """Downsample a grid, balancing each week independently across all shoppers."""
    config = Draw(["fold"], seed=seed)
    roster = grid.shoppers.withColumn("fold", F.explode(grid.weeks))
    roster = roster.withColumn("weeks", F.array("fold"))
    return build_sampled_cells(
        sample_negatives(activity, roster, grid.catalogue, config, config.stratum)
    )


def downsample_rows(df: DataFrame, config: Draw) -> DataFrame:
    """Return a balanced sample of existing labelled rows, preserving all columns.

    Sampling runs on the keys alone and yields one hash threshold per stratum. If the input is
    already partitioned by stratum, it is filtered on that threshold without a shuffle or sort.
    """
    sample_key = F.struct(
        F.xxhash64(F.lit(config.seed), *KEY_COLUMNS).alias("lot"), *KEY_COLUMNS
    )
    strata = df.groupBy(*config.stratum)
    count_exprs = [
        F.count_if(is_purchased_or_offered()).alias("kept"),
        F.count_if(~is_purchased_or_offered()).alias("negatives"),
    ]
    negative_keys = strata.agg(
        F.sort_array(
            F.collect_list(F.when(~is_purchased_or_offered(), sample_key))
        ).alias("lots")
    )
    threshold = F.get("lots", (F.col("quota") - 1).cast("int")).alias("last_lot")
    quotas = join_copartitioned(
        negative_keys,
        with_negative_quota(strata.agg(*count_exprs), config),
        config.stratum,
    )
    return (
        df.join(
            quotas.select(*config.stratum, threshold).hint("shuffle_hash"),
            config.stratum,
        )
        .filter(is_purchased_or_offered() | (sample_key <= F.col("last_lot")))
        .select(*df.columns)
    )


def downsample_grid_approx(
    activity: DataFrame, grid: Grid, seed: int = SEED
) -> DataFrame:
    """Approximately balance a grid by Bernoulli sampling of negatives at a single rate.

    Adds a `weight` column with the inverse of each row's sampling probability.
    """
    kept_count_df = grid.restrict(activity).agg(F.count("*").alias("kept"))
    n_negatives = grid.cells_per_product() * grid.catalogue.size - F.col("kept")
    rate = kept_count_df.select(
        F.least(F.try_divide("kept", n_negatives), F.lit(1.0))
    ).first()[0]
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), *KEY_COLUMNS), F.lit(SAMPLING_RATE_RESOLUTION)
    )
    return (
        grid.cells(activity)
        .filter(
            is_purchased_or_offered()
            | (hash_bucket < round(rate * SAMPLING_RATE_RESOLUTION))
        )
        .withColumn(
            "weight",
            F.when(is_purchased_or_offered(), 1.0).otherwise(
                1 / rate if rate else None
            ),
        )
    )
