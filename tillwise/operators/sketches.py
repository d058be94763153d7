"""Approximate aggregations using fixed-size sketches, where exact results aren't worth the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.config import PREDICTION_WEEK, ROLLING_WINDOW_WEEKS
from tillwise.functions.values import coalesce_zero
from tillwise.operators import events
from tillwise.operators.catalogue import Catalogue
from tillwise.operators.layout import get_shuffle_partitions

# HyperLogLog with 2**14 registers: a standard error of 0.8%, and nearly exact for small counts.
REGISTER_BITS = 14

# Theta sketches keep 2**13 hashes: exact up to that count, and a standard error of 1.1% beyond.
HASH_BITS = 13

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def estimate_shopper_variety(baskets: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Estimate each shopper's distinct product, category and week counts from the raw rows."""

    def estimate_distinct_count(col_name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(col_name, REGISTER_BITS))

    return (
        catalogue.label(events.drop_null_keys(baskets), "category")
        .groupBy("shopper")
        .agg(
            estimate_distinct_count("product").alias("approx_products"),
            estimate_distinct_count("category").alias("approx_categories"),
            estimate_distinct_count("week").alias("approx_weeks"),
        )
    )


def estimate_product_reach(
    baskets: DataFrame,
    spans: Sequence[int] = ROLLING_WINDOW_WEEKS,
    last_week: int = PREDICTION_WEEK,
) -> DataFrame:
    """Estimate each product's distinct buyers over rolling windows of preceding calendar weeks.

    Covers weeks 1 through `last_week`. The input is scanned once to build a sketch per product and
    week. Each window merges those sketches, at a cost independent of the number of shoppers.
    """
    weekly_sketches = (
        events.drop_null_keys(baskets)
        .filter(F.col("week").between(1 - max(spans), last_week - 1))
        .groupBy("product", F.col("week").alias("sold_in"))
        .agg(F.theta_sketch_agg("shopper", HASH_BITS).alias("buyers"))
    )
    purchase_week = F.col("sold_in")
    span = F.col("span_weeks")
    return (
        # Repartition by product first so that the exploded sketches need no shuffle.
        weekly_sketches.repartition(get_shuffle_partitions(weekly_sketches), "product")
        .withColumn("span_weeks", F.explode(F.lit(list(spans))))
        .withColumn(
            "week", F.explode(F.sequence(purchase_week + 1, purchase_week + span))
        )
        .filter(F.col("week").between(1, last_week))
        .groupBy("week", "product", "span_weeks")
        .agg(
            F.theta_sketch_estimate(F.theta_union_agg("buyers", HASH_BITS)).alias(
                "approx_shoppers"
            )
        )
    )


def estimate_basket_quantiles(
    purchases: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate weekly percentiles of basket size and value, without interpolation."""
    probabilities = [percentile / 100 for percentile in percentiles]
    metric_cols = ["basket_size", "basket_value"]
    weekly_df = (
        purchases.groupBy("week", "shopper")
        .agg(
            F.count("*").alias("basket_size"),
            coalesce_zero(F.sum("price")).alias("basket_value"),
        )
        .groupBy("week")
        .agg(
            F.count("*").alias("n_baskets"),
            *[
                F.percentile_approx(c, probabilities, PERCENTILE_ACCURACY).alias(c)
                for c in metric_cols
            ],
        )
    )
    exploded_percentiles = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), *metric_cols)
    )
    return weekly_df.select("week", "n_baskets", exploded_percentiles).select(
        "week", "percentile", "n_baskets", *metric_cols
    )
