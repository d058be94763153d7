"""Point-in-time price and shopper features, as of the start of each week."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.columns import VARIETY_COLUMNS
from tillwise.functions.periods import prior_weeks_window
from tillwise.operators.catalogue import Catalogue
from tillwise.operators.layout import (
    BROADCAST_CATALOGUE_ROWS,
    broadcast_if_small,
    repartition_by_shopper,
)


def market(
    activity: DataFrame, catalogue: Catalogue, weeks: Sequence[int]
) -> DataFrame:
    """Compute `original_price` and `avg_categorical_discount` per catalogue product and given week.

    The price is the maximum paid in any earlier week. The discount is the mean monetary value of
    the category's offers in all earlier weeks, each valued at the price known when it was made.
    """
    weekly_df = activity.groupBy("week", "product").agg(
        F.max("price").alias("highest"),
        F.sum("discount").cast("decimal(19, 0)").alias("percents"),
        F.count("discount").alias("n_offers"),
    )
    requested_week = F.explode(F.lit(np.array(weeks, np.int32))).alias("week")
    product_weeks = catalogue.rows.select(
        requested_week, "product", F.lit(True).alias("is_wanted")
    )
    price = F.col("original_price")
    category_window = prior_weeks_window("category")
    total_offer_value = (
        F.sum(price * F.col("percents")).over(category_window).cast("double") / 100
    )
    n_priced_offers = F.sum(F.when(price.isNotNull(), F.col("n_offers"))).over(
        category_window
    )
    price_features = (
        catalogue.label(
            product_weeks.join(weekly_df, ["week", "product"], "full"),
            "category",
            how="inner",
        )
        .withColumn(
            "original_price", F.max("highest").over(prior_weeks_window("product"))
        )
        .withColumn(
            "avg_categorical_discount", F.try_divide(total_offer_value, n_priced_offers)
        )
        .filter("is_wanted")
        .select("week", "product", "original_price", "avg_categorical_discount")
    )
    return broadcast_if_small(price_features, BROADCAST_CATALOGUE_ROWS)


def compute_cumulative_shopper_stats(
    purchases: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Collect each shopper's running totals at the end of each purchase week into `milestones`."""

    def count_nth_purchases(n: int, level: str) -> Column:
        return F.count_if(F.col(level).isNotNull() & (F.col(f"{level}_no") == n))

    weekly_aggs = {
        "spent": F.sum("price"),
        "n_priced": F.count("price"),
        "n_purchases": F.count("*"),
        "products": count_nth_purchases(1, "product"),
        "categories": count_nth_purchases(1, "category"),
        "repeated_products": count_nth_purchases(2, "product"),
        "repeated_categories": count_nth_purchases(2, "category"),
    }
    row_numbers = {
        f"{level}_no": F.row_number().over(
            Window.partitionBy("shopper", level).orderBy("week")
        )
        for level in ("product", "category")
    }
    cumulative_window = Window.partitionBy("shopper").orderBy("week")
    return (
        repartition_by_shopper(catalogue.label(purchases, "category"))
        .withColumns(row_numbers)
        .groupBy("shopper", "week")
        .agg(*[agg_expr.alias(name) for name, agg_expr in weekly_aggs.items()])
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in weekly_aggs}
        )
        .groupBy("shopper")
        .agg(
            F.sort_array(F.collect_list(F.struct("week", *weekly_aggs))).alias(
                "milestones"
            )
        )
    )


def habits_before(week: Column, n_weeks: Column) -> Column:
    """Return a struct of spending and variety features for the `n_weeks` weeks before `week`.

    The features are derived from the latest `milestones` entry before `week`.
    """

    def build_feature_struct(totals: Column) -> Column:
        variety_exprs = [
            totals["products"],
            totals["categories"],
            F.try_divide(totals["repeated_products"], totals["products"]),
            F.try_divide(totals["repeated_categories"], totals["categories"]),
        ]
        return F.struct(
            F.try_divide(totals["spent"], totals["n_priced"]).alias(
                "average_price_per_shopper"
            ),
            F.try_divide(totals["n_purchases"], n_weeks).alias("average_basket_size"),
            *[expr.alias(name) for name, expr in zip(VARIETY_COLUMNS, variety_exprs)],
        )

    prior_totals = F.filter("milestones", lambda totals: totals["week"] < week)
    return F.transform(
        F.array(F.try_element_at(prior_totals, F.lit(-1))), build_feature_struct
    )[0]
