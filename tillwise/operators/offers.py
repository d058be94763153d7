"""Coupon features, aggregated by shopper, category and week."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.columns import COUPON_COUNT_COLUMNS
from tillwise.functions.values import discount_value, coalesce_zero
from tillwise.operators import events
from tillwise.operators.catalogue import Catalogue
from tillwise.operators.dimension import Dimension
from tillwise.operators.layout import repartition_by_shopper
from tillwise.operators.split import Split


def category_flags(coupons: DataFrame, catalogue: Catalogue, split: Split) -> DataFrame:
    """Flag each distinct (week, shopper, category) that has a coupon in the training weeks."""
    training_coupons = catalogue.label(
        split.training(events.drop_null_keys(coupons)), "category", how="inner"
    )
    distinct_keys = training_coupons.select("week", "shopper", "category").distinct()
    return distinct_keys.withColumn("coupon_in_same_category", F.lit("Yes"))


def compute_mean_offer_values(
    offers: DataFrame, catalogue: Catalogue, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the count and mean monetary value of offers per group and offered category."""
    priced_offers = catalogue.label(offers, "category", "original_price")
    offer_value = discount_value(F.col("discount"))
    return priced_offers.groupBy(*group_cols, "category").agg(
        F.count(offer_value).alias("valued_offers"),
        F.avg(offer_value).alias("avg_categorical_discount"),
    )


def category_discounts(
    offers: DataFrame, catalogue: Catalogue, split: Split
) -> DataFrame:
    """Compute the mean value of training offers per scope, for every catalogue category."""
    mean_values = compute_mean_offer_values(
        split.scoped(split.training(offers)), catalogue, split.scope
    )
    dense_df = catalogue.categories.complete(mean_values, split.scope)
    return dense_df.withColumn("valued_offers", coalesce_zero("valued_offers"))


def aggregate_weekly_coupons(categorized_offers: DataFrame) -> DataFrame:
    """Collect `offered_categories` and count discounted offers by category, per shopper-week."""
    discounted_category = F.when(F.col("discount").isNotNull(), F.col("category"))
    count_exprs = [
        F.expr(f"count(if(counted = {category}, 1, NULL)) AS {name}")
        for category, name in enumerate(COUPON_COUNT_COLUMNS)
    ]
    return (
        categorized_offers.withColumn("counted", discounted_category)
        .groupBy("shopper", "week")
        .agg(F.collect_set("category").alias("offered_categories"), *count_exprs)
    )


def category_counts(
    coupons: DataFrame, catalogue: Catalogue, split: Split
) -> DataFrame:
    """Count coupons per category, for all shoppers and weeks with offers through the test week."""
    valid_coupons = split.through_test(events.drop_null_keys(coupons))
    week_dim = Dimension.of(valid_coupons.select("week").distinct(), "week")
    sparse_df = aggregate_weekly_coupons(
        catalogue.label(events.offers(valid_coupons), "category")
    )
    dense_df = week_dim.complete(sparse_df.drop("offered_categories"), ["shopper"])
    return dense_df.select("week", "shopper", *COUPON_COUNT_COLUMNS).fillna(0)


def coupons_by_week(offers: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Collect each shopper's weekly coupon aggregates into a map for `get_coupons_for_week`.

    The map size is bounded by the number of calendar weeks.
    """
    weekly_df = aggregate_weekly_coupons(
        repartition_by_shopper(catalogue.label(offers, "category", how="inner"))
    )
    entries = F.collect_list(
        F.struct("week", F.struct("offered_categories", *COUPON_COUNT_COLUMNS))
    )
    return weekly_df.groupBy("shopper").agg(
        F.map_from_entries(entries).alias("coupons_by_week")
    )


def get_coupons_for_week(week: Column) -> Column:
    """Look up a week's struct in `coupons_by_week`, defaulting to zeros if it has no offers."""
    zero_counts_sql = ", ".join(f"0L AS {name}" for name in COUPON_COUNT_COLUMNS)
    default_struct = F.expr(
        f"struct(CAST(array() AS ARRAY<INT>) AS offered_categories, {zero_counts_sql})"
    )
    return F.coalesce(F.try_element_at("coupons_by_week", week), default_struct)
