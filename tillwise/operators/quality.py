"""Data quality checks that count raw rows violating the feature build's assumptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.columns import KEY_COLUMNS
from tillwise.config import PREDICTION_WEEK
from tillwise.functions.values import coalesce_zero
from tillwise.operators.catalogue import Catalogue
from tillwise.operators.events import has_complete_key
from tillwise.operators.layout import union_all


def count_input_violations(
    baskets: DataFrame, coupons: DataFrame, shoppers: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Return the number of violating rows per table and rule, including zero counts."""
    checks = {
        "baskets": (baskets, "price", F.col("price") < 1),
        "coupons": (coupons, "discount", ~F.col("discount").between(1, 100)),
    }
    return union_all(
        count_table_violations(*check, shoppers, catalogue).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name, check in checks.items()
    )


def count_table_violations(
    raw_df: DataFrame,
    amount_col: str,
    is_invalid_amount: Column,
    shoppers: DataFrame,
    catalogue: Catalogue,
) -> DataFrame:
    """Evaluate all rules on one table in a single scan. Nulls violate only the two null rules."""
    key_stats = raw_df.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.count_if(F.col(amount_col).isNull()).alias("null_amount"),
        F.count_if(is_invalid_amount).alias("bad_amount"),
        (F.min(amount_col) != F.max(amount_col)).alias("disagree"),
    )
    row_count = F.col("copies")
    is_unlisted_product = F.col("product").isNotNull() & F.col("position").isNull()
    violation_counts = {
        "null_key": F.when(~has_complete_key(), row_count),
        "null_amount": F.col("null_amount"),
        "bad_amount": F.col("bad_amount"),
        "bad_week": F.when(~F.col("week").between(0, PREDICTION_WEEK - 1), row_count),
        "unlisted_product": F.when(is_unlisted_product, row_count),
        "repeated_key": F.when(has_complete_key(), row_count - 1),
        "conflicting_key": F.when(has_complete_key() & F.col("disagree"), row_count),
    }
    violation_sums = [
        coalesce_zero(F.sum(rule)).alias(rule) for rule in violation_counts
    ]

    # The shopper table grows with the data, so join it after aggregating to one row per shopper.
    shopper_stats = (
        catalogue.label(key_stats, "position")
        .withColumns(violation_counts)
        .groupBy("shopper")
        .agg(F.sum(row_count).alias("copies"), *violation_sums)
        .join(
            shoppers.select("shopper", F.lit(True).alias("listed")), "shopper", "left"
        )
    )
    unlisted_shopper_count = F.when(
        F.col("shopper").isNotNull() & F.col("listed").isNull(), row_count
    )
    totals = shopper_stats.agg(
        coalesce_zero(F.sum(row_count)).alias("total_rows"),
        coalesce_zero(F.sum(unlisted_shopper_count)).alias("unlisted_shopper"),
        *violation_sums,
    )
    violations = totals.unpivot("total_rows", None, "rule", "bad_rows")
    return violations.select("rule", "bad_rows", "total_rows")
