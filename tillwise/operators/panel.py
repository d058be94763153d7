"""Preprocessed inputs for a feature build, and shopper profiles as of each split."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators import events, history, offers
from tillwise.operators.catalogue import Catalogue, priced_products
from tillwise.operators.layout import materialize_by_shopper
from tillwise.operators.split import Split, collect_distinct_weeks
from tillwise.sources.scratch import materialize


@dataclass(frozen=True)
class Panel:
    """Feature inputs, prepared once and reused across splits."""

    activity: DataFrame
    shoppers: DataFrame
    catalogue: Catalogue

    @classmethod
    def of(
        cls,
        baskets: DataFrame,
        coupons: DataFrame,
        shoppers: DataFrame,
        products: DataFrame,
    ) -> "Panel":
        """Deduplicate the raw rows and materialize them, bucketed by shopper.

        Splits and samples built on the result do not need to shuffle the history again.
        """
        bucketed_activity = materialize_by_shopper(events.activity(baskets, coupons))
        return cls(
            bucketed_activity,
            shoppers.select("shopper"),
            priced_products(products, baskets),
        )

    @property
    def purchases(self) -> DataFrame:
        return self.activity.filter(F.col("target") == 1)

    @property
    def offers(self) -> DataFrame:
        return self.activity.filter("offered")

    def profiles(self, splits: Sequence[Split]) -> DataFrame:
        """Build shopper-level features, with one row per `split_week` and listed shopper.

        Besides spending and variety, each row has its scope's training `weeks`, `has_test_week`
        and `category_discounts`. `counted_weeks` lists the weeks in which the shopper has coupon
        counts: the scope's offer weeks, or null if the shopper never had an offer.
        """
        base_split = splits[0]
        if any(replace(split, week=base_split.week) != base_split for split in splits):
            raise ValueError(
                "splits that are built together may differ only in their week"
            )
        scope_keys = ["split_week", *base_split.scope]
        shopper_keys = ["split_week", "shopper"]
        is_training = F.col("week") < F.col("split_week")
        is_purchase = F.col("target") == 1

        def explode_split_weeks(df: DataFrame) -> DataFrame:
            split_weeks = sorted({split.week for split in splits})
            return df.withColumn("split_week", F.explode(F.lit(split_weeks)))

        activity = base_split.scoped(self.activity)
        weekly_df = activity.groupBy(*base_split.scope, "week").agg(
            *events.fact_aggregations()
        )
        calendars = (
            explode_split_weeks(weekly_df)
            .filter("week <= split_week")
            .groupBy(*scope_keys)
            .agg(
                collect_distinct_weeks(is_purchase & is_training).alias("weeks"),
                F.bool_or(is_purchase & ~is_training).alias("has_test_week"),
                collect_distinct_weeks(F.col("offered")).alias("offer_weeks"),
            )
        )
        split_activity = explode_split_weeks(activity).filter("week <= split_week")
        entries = F.collect_list(F.struct("category", "avg_categorical_discount"))
        discounts = (
            offers.compute_mean_offer_values(
                split_activity.filter(F.col("offered") & is_training),
                self.catalogue,
                scope_keys,
            )
            .filter(F.col("category").isNotNull())
            .groupBy(*scope_keys)
            .agg(F.map_from_entries(entries).alias("category_discounts"))
        )
        scope_stats = calendars.join(discounts, scope_keys, "left")
        shopper_totals = split_activity.groupBy(*shopper_keys).agg(
            *history.spending_aggregations(is_purchase & is_training),
            F.bool_or("offered").alias("has_offers")
        )
        variety = history.variety(
            split_activity.filter(is_purchase & is_training),
            self.catalogue,
            shopper_keys,
        )
        derived_cols = {
            "counted_weeks": F.when(F.col("has_offers"), F.col("offer_weeks")),
            "average_basket_size": history.basket_size(F.col("weeks")),
        }
        return materialize(
            explode_split_weeks(base_split.scoped(self.shoppers))
            .join(shopper_totals, shopper_keys, "left")
            .join(variety, shopper_keys, "left")
            # Without chunks, the scope statistics have one row per split, so broadcast them.
            .join(
                scope_stats if base_split.scope else F.broadcast(scope_stats),
                scope_keys,
                "left",
            )
            .withColumn("weeks", base_split.training_weeks(F.col("weeks")))
            .withColumns(derived_cols)
            .drop("offer_weeks", "has_offers", "n_purchases")
        )
