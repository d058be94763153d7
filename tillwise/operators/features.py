"""Build the feature rows for a split: all cells, a balanced sample, or a single week.

Only sparse activity and one row per shopper are shuffled. The wide feature rows are generated
last, within each shopper's partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.columns import (
    FEATURE_TABLE_COLUMNS,
    FINAL_COLUMNS,
    KEY_COLUMNS,
    LEVELS,
    MERGED_COLUMNS,
    SPENDING_COLUMNS,
    VARIETY_COLUMNS,
)
from tillwise.config import SEED
from tillwise.functions.values import discounted_price, coalesce_zero, to_yes_no
from tillwise.operators import events, history, offers, past, timing
from tillwise.operators.dimension import Dimension
from tillwise.operators.grid import facts_by_week, with_facts
from tillwise.operators.layout import (
    repartition_by_shopper,
    join_copartitioned,
    union_all,
)
from tillwise.operators.panel import Panel
from tillwise.operators.sampling import (
    Draw,
    sample_negatives,
    is_purchased_or_offered,
    build_sampled_cells,
)
from tillwise.operators.split import Split


@dataclass(frozen=True)
class FeatureBuilder:
    """Builds the feature tables of a panel for one split.

    `profiles` holds the split's `Panel.profiles`. For a strict split, `market` holds the result
    of `past.market`.
    """

    panel: Panel
    split: Split
    profiles: DataFrame
    market: DataFrame | None = None

    @classmethod
    def at(cls, panel: Panel, split: Split) -> "FeatureBuilder":
        return cls.at_each(panel, [split])[0]

    @classmethod
    def at_each(cls, panel: Panel, splits: Sequence[Split]) -> list["FeatureBuilder"]:
        """Create one builder per split, computing all profiles in shared passes over the panel."""
        profiles, market = panel.profiles(splits), None
        if splits[0].strict_past:
            weeks_df = profiles.select(
                F.explode(F.array_append("weeks", F.col("split_week")))
            )
            weeks = [week for (week,) in weeks_df.distinct().collect()]
            market = past.market(panel.activity, panel.catalogue, weeks)
        return [
            cls(
                panel, split, profiles.filter(F.col("split_week") == split.week), market
            )
            for split in splits
        ]

    @cached_property
    def priced_products(self) -> Dimension:
        """The products that have an original price in the split week."""
        prices = self.panel.catalogue.rows
        if self.split.strict_past:
            prices = self.split.apart(self.market).test
        return Dimension.of(
            prices.filter("original_price IS NOT NULL").select("product"), "product"
        )

    def all_cells(self) -> DataFrame:
        """Build every cell up to and including the test week, with all features except timing."""
        panel, split = self.panel, self.split
        if split.strict_past:
            raise ValueError(
                "the dense table has one history per shopper, so it cannot be strict"
            )
        purchase_count = F.count_if((F.col("target") == 1) & split.is_training())
        pairs = panel.catalogue.summarize(
            split.through_test(panel.activity),
            panel.shoppers,
            facts_by_week(),
            purchase_count.alias("product_purchases"),
        )
        category_window = Window.partitionBy("shopper", "category")
        pairs = pairs.withColumn(
            "category_purchases", F.sum("product_purchases").over(category_window)
        )

        weeks_through_test = F.when(
            F.col("has_test_week"), F.array_append("weeks", split.week)
        )
        calendar = F.transform(
            weeks_through_test.otherwise(F.col("weeks")),
            lambda week: F.struct(
                week.alias("week"), self._counted_coupons(week).alias("coupons")
            ),
        )
        profiles = self._roster(split.through_test(panel.offers)).withColumn(
            "calendar", calendar
        )
        pairs = join_copartitioned(pairs, profiles).withColumns(self._history())
        cells = with_facts(pairs.select("*", F.inline("calendar")))
        return self._finish(
            cells, MERGED_COLUMNS, split.is_training() | F.lit(split.flag_test_coupons)
        )

    def preview(self, n: int = 5) -> DataFrame:
        """Return the first `n` training rows of `all_cells` in key order."""
        # These rows always fall within the first n grid weeks, so later weeks can be skipped.
        overrides = {"weeks": F.slice("weeks", 1, n), "has_test_week": F.lit(False)}
        cells = replace(self, profiles=self.profiles.withColumns(overrides)).all_cells()
        return cells.orderBy(*KEY_COLUMNS).limit(n)

    def training_rows(self, seed: int = SEED) -> DataFrame:
        """Build a balanced sample of the training cells, with features based on the full grid."""
        panel, split = self.panel, self.split
        calendar = F.transform("weeks", self._counted_coupons)
        profiles = self._roster(split.training(panel.offers)).withColumn(
            "calendar", calendar
        )
        profiles = self._with_habits(profiles, F.transform("weeks", past.habits_before))
        sampling_spec = Draw.within(split, seed)
        sampled_df = sample_negatives(
            split.training(panel.activity), profiles, panel.catalogue, sampling_spec
        )
        cells = timing.with_timing_features(
            build_sampled_cells(timing.index_purchases(sampled_df)), split
        )
        features = self._history("week" if split.strict_past else "split_week")
        features["coupons"] = F.get("calendar", F.col("index"))
        return self._finish(
            self._as_known(cells.withColumns(features), F.col("index")),
            FEATURE_TABLE_COLUMNS,
        )

    def negative_rate(self, sample: DataFrame) -> float:
        """Return the fraction of negative training cells included in a `training_rows` sample."""
        n_events, n_sampled = sample.agg(
            F.count_if(is_purchased_or_offered()),
            F.count_if(~is_purchased_or_offered()),
        ).first()
        (n_shopper_weeks,) = self.profiles.agg(F.sum(F.size("weeks"))).first()
        return (
            n_sampled / (n_shopper_weeks * self.panel.catalogue.size - n_events)
            if n_sampled
            else 1.0
        )

    def test_rows(self) -> DataFrame:
        """Build every cell of the test week, partitioned by shopper.

        Unless the split is strict, a scope must have purchases both in and before that week.
        """
        panel, split = self.panel, self.split
        coupons = self._counted_coupons(F.col("split_week"))
        profiles = self._roster(split.apart(panel.offers).test).withColumn(
            "coupons", coupons
        )
        if not split.strict_past:
            profiles = profiles.filter(F.col("has_test_week") & (F.size("weeks") > 0))
        is_purchase_or_test = (F.col("target") == 1) | ~split.is_training()
        cells = self._split_week_cells(
            split.through_test(panel.activity).filter(is_purchase_or_test), profiles
        )
        return self._finish(
            cells, FEATURE_TABLE_COLUMNS, split.flag_test_coupons or split.strict_past
        )

    def prediction_rows(self, assigned_coupons: DataFrame | None = None) -> DataFrame:
        """Build every cell of the split week, unlabelled, assuming the given coupon assignment.

        `assigned_coupons` has any number of rows with `shopper`, `product` and `discount`. Rows
        are deduplicated by shopper and product, keeping the highest discount.
        """
        panel, split = self.panel, self.split
        coupons = (
            panel.offers.limit(0) if assigned_coupons is None else assigned_coupons
        )
        planned_offers = events.offers(coupons.withColumn("week", F.lit(split.week)))
        activity_dfs = [
            split.training(panel.purchases),
            planned_offers.withColumn("offered", F.lit(True)),
        ]
        profiles = self._roster(planned_offers).withColumn(
            "coupons", offers.get_coupons_for_week(F.col("split_week"))
        )
        return self._finish(
            self._split_week_cells(union_all(activity_dfs), profiles), FINAL_COLUMNS
        ).drop("target")

    def _split_week_cells(self, activity: DataFrame, profiles: DataFrame) -> DataFrame:
        shopper_stats = past.habits_before(F.col("split_week"), F.size("weeks"))
        profiles = self._with_habits(profiles, F.array(shopper_stats))
        cells = timing.build_split_week_cells(
            activity, profiles, self.panel.catalogue, self.split
        )
        return self._as_known(cells.withColumns(self._history()), F.lit(0))

    def _with_habits(self, profiles: DataFrame, shopper_stats: Column) -> DataFrame:
        """For a strict split, add `habits`: an array of per-week `past.habits_before` results."""
        if not self.split.strict_past:
            return profiles
        purchases = self.split.training(self.panel.purchases)
        joined_df = join_copartitioned(
            profiles,
            past.compute_cumulative_shopper_stats(purchases, self.panel.catalogue),
        )
        return joined_df.withColumn("habits", shopper_stats).drop("milestones")

    def _as_known(self, cells: DataFrame, stats_index: Column) -> DataFrame:
        """For a strict split, replace look-ahead features with their values as of the cell's week."""
        if not self.split.strict_past:
            return cells
        shopper_stats = F.get("habits", stats_index)
        cells = cells.withColumns(
            {
                name: shopper_stats[name]
                for name in (*SPENDING_COLUMNS, *VARIETY_COLUMNS)
            }
        )
        base_cells = cells.drop("original_price", "avg_categorical_discount")
        return base_cells.join(self.market, ["week", "product"])

    def _counted_coupons(self, week: Column) -> Column:
        """Return the shopper's coupons for `week`; null outside `counted_weeks` unless strict."""
        is_counted = F.lit(self.split.strict_past) | F.array_contains(
            "counted_weeks", week
        )
        return F.when(is_counted, offers.get_coupons_for_week(week))

    def _roster(self, offers_df: DataFrame) -> DataFrame:
        weekly_coupons = offers.coupons_by_week(offers_df, self.panel.catalogue)
        return join_copartitioned(repartition_by_shopper(self.profiles), weekly_coupons)

    def _history(self, cutoff_column: str = "split_week") -> dict[str, Column]:
        """Return the category discount and purchase frequencies as of the `cutoff_column` week."""
        discount = F.try_element_at("category_discounts", F.col("category"))
        features = {"avg_categorical_discount": discount}
        for level in LEVELS:
            purchase_count = coalesce_zero(f"{level}_purchases")
            features |= history.frequency_features(
                level, purchase_count, F.greatest(cutoff_column, F.lit(1))
            )
        return features

    def _finish(
        self,
        cells: DataFrame,
        columns: Sequence[str],
        flag_category_coupons: Column | bool = True,
    ) -> DataFrame:
        """Add the labels, the week's `coupons` fields, and the paid or imputed price."""
        has_category_offer = F.array_contains("offered_categories", F.col("category"))
        offer_price = discounted_price(F.col("discount"))
        derived_columns = {
            "price": (
                offer_price
                if self.split.strict_past
                else F.coalesce("price", offer_price)
            ),
            "coupon_in_same_category": to_yes_no(
                F.lit(flag_category_coupons) & has_category_offer
            ),
        }
        # Unlike `coupons.*`, a generator makes whole-stage codegen start a new method. A single
        # method for these rows would approach the JVM's size limit for JIT compilation.
        labelled_cells = events.with_labels(
            cells.select("*", F.inline(F.array("coupons")))
        )
        return labelled_cells.withColumns(derived_columns).selectExpr(
            *self.split.scope, *columns
        )
