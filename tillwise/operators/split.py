"""Time-based train/test splits and their week calendars."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.periods import shopper_chunk_id
from tillwise.functions.values import coalesce_empty_array
from tillwise.operators import events
from tillwise.operators.catalogue import Catalogue
from tillwise.operators.layout import join_group_summary


class TrainTest(NamedTuple):
    train: DataFrame
    test: DataFrame


@dataclass(frozen=True)
class Split:
    """Train/test cutoff and the options that control how features are computed.

    Attributes:
        week: The test week. All earlier weeks are training weeks.
        chunk_size: If set, calendars, category discounts and negative samples are computed per
            chunk of this many shopper ids. Otherwise they are computed over all shoppers.
        reset_recency: By default the test week's recency is the last training week's plus 1,
            even after a purchase in that week. If set, such a purchase resets it to 1.
        flag_test_coupons: By default `coupon_in_same_category` uses training coupons only, and
            is 'No' throughout the test week. If set, it also uses the test week's coupons.
        strict_past: By default a training row's frequency, spending, variety and price features
            cover all training weeks, including its own, which leaks the label. If set, features
            are point-in-time correct: they exclude purchases from the row's week onward and offers
            from later weeks. The test week then follows the same rules as the training weeks, and
            has rows even without purchases.
        fill_calendar: By default weeks without any purchase are skipped. If set, the training
            weeks are contiguous from the first purchase to the test week.
    """

    week: int
    chunk_size: int | None = None
    reset_recency: bool = False
    flag_test_coupons: bool = False
    strict_past: bool = False
    fill_calendar: bool = False

    @property
    def scope(self) -> list[str]:
        """The grouping columns for shared statistics."""
        return ["chunk"] if self.chunk_size else []

    @property
    def horizon(self) -> int | None:
        """The exclusive cutoff week for all training, including product embeddings, or None."""
        return self.week if self.strict_past else None

    def scoped(self, df: DataFrame) -> DataFrame:
        """Add the `scope` columns."""
        return (
            df.withColumn("chunk", shopper_chunk_id(self.chunk_size))
            if self.chunk_size
            else df
        )

    def training_weeks(self, purchase_weeks: Column) -> Column:
        """Build the calendar from the sorted training weeks with a purchase (null if none)."""
        contiguous_weeks = F.sequence(F.get(purchase_weeks, 0), F.col("split_week") - 1)
        return coalesce_empty_array(
            contiguous_weeks if self.fill_calendar else purchase_weeks
        )

    def is_training(self) -> Column:
        return F.col("week") < self.week

    def training(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_training())

    def through_test(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("week") <= self.week)

    def apart(self, df: DataFrame) -> TrainTest:
        return TrainTest(self.training(df), df.filter(F.col("week") == self.week))


def split_events(
    baskets: DataFrame,
    coupons: DataFrame,
    shoppers: DataFrame,
    catalogue: Catalogue,
    split: Split,
) -> dict[str, TrainTest]:
    """Split listed shoppers' purchases ('baskets') and offers ('coupons') into train and test."""
    tables = {"baskets": events.purchases(baskets), "coupons": events.offers(coupons)}
    return {
        name: split.apart(
            catalogue.label(df.join(shoppers, "shopper", "left_semi"), "category")
        )
        for name, df in tables.items()
    }


def collect_distinct_weeks(condition: Column | None = None) -> Column:
    """Aggregate the distinct weeks of rows matching `condition` into a sorted array."""
    week = F.col("week") if condition is None else F.when(condition, F.col("week"))
    return F.sort_array(F.collect_set(week))


def build_week_calendar(
    baskets: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Collect each group's weeks with at least one purchase into a sorted `weeks` array.

    Grids and week counts use this calendar, so a week with missing data is skipped rather than
    treated as a week with zero purchases.
    """
    return (
        events.drop_null_keys(baskets)
        .groupBy(*group_cols)
        .agg(collect_distinct_weeks().alias("weeks"))
    )


def build_training_roster(
    baskets: DataFrame, shoppers: DataFrame, split: Split
) -> DataFrame:
    """Return the listed shoppers with the `split_week` and their scope's training `weeks`."""
    calendar = build_week_calendar(split.scoped(split.training(baskets)), split.scope)
    roster = join_group_summary(
        split.scoped(shoppers.select("shopper")), calendar, split.scope
    )
    weeks = split.training_weeks(F.col("weeks"))
    return roster.withColumn("split_week", F.lit(split.week)).withColumn("weeks", weeks)
