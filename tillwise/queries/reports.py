"""Full-history reports on coupon effects and approximate shopping behaviour metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import FIRST_SPLIT_WEEK
from tillwise.operators import effects, events, sketches
from tillwise.operators.catalogue import build_catalogue, priced_products
from tillwise.operators.grid import Grid
from tillwise.operators.split import Split
from tillwise.sources.inputs import Inputs


def coupon_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate offers, redemptions and discount cost by week and category."""
    inputs = Inputs(spark, data_dir)
    activity = events.activity(inputs.baskets, inputs.coupons)
    return effects.compute_redemption_stats(
        activity, priced_products(inputs.products, inputs.baskets)
    )


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's purchase rate per discount and its lift over no discount."""
    return effects.compute_discount_lift(*_load_activity_and_grid(spark, data_dir))


def category_coupon_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether coupons cannibalize purchases of other products in the same category."""
    return effects.compute_spillover_rates(*_load_activity_and_grid(spark, data_dir))


def repurchase_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase rates by weeks since the last purchase, to show when coupons work best."""
    return effects.compute_repurchase_rates(*_load_activity_and_grid(spark, data_dir))


def approx_shopper_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shopper's distinct products, categories and active training weeks."""
    inputs = Inputs(spark, data_dir)
    baskets = Split(FIRST_SPLIT_WEEK).training(inputs.baskets)
    return sketches.estimate_shopper_variety(baskets, build_catalogue(inputs.products))


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shoppers per product over the lookback windows before each week."""
    return sketches.estimate_product_reach(Inputs(spark, data_dir).baskets)


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly median, 90th and 99th percentiles of basket size and value."""
    return sketches.estimate_basket_quantiles(
        events.purchases(Inputs(spark, data_dir).baskets)
    )


def _load_activity_and_grid(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Grid]:
    inputs = Inputs(spark, data_dir)
    grid = Grid.of(inputs.baskets, inputs.shoppers, build_catalogue(inputs.products))
    return events.activity(inputs.baskets, inputs.coupons), grid
