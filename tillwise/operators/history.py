"""Purchase history features over the training weeks: frequency, spending and variety."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.columns import SPENDING_COLUMNS
from tillwise.functions.values import coalesce_zero
from tillwise.operators.catalogue import Catalogue
from tillwise.operators.split import Split


def frequency_features(
    level: str, purchase_count: Column, split_week: Column | int
) -> dict[str, Column]:
    """Return the purchases per week and a reorder flag for more than one purchase.

    The denominator is the split week number, not the number of weeks with data.
    """
    return {
        f"ratio_{level}_count": purchase_count / split_week,
        f"reordered_{level}": (purchase_count > 1).cast("int"),
    }


def product_history(purchases: DataFrame, split: Split) -> DataFrame:
    """Compute frequency features for each shopper-product pair with a training purchase."""
    counts = split.training(purchases).groupBy("shopper", "product").count()
    features = frequency_features("product", F.col("count"), split.week)
    return counts.withColumns(features).drop("count")


def category_history(
    purchases: DataFrame, catalogue: Catalogue, split: Split
) -> DataFrame:
    """Compute frequency features in every category for each shopper with a training purchase."""
    training_purchases = catalogue.label(split.training(purchases), "category")
    counts = training_purchases.groupBy("shopper", "category").count()
    dense_counts = catalogue.categories.complete(counts, ["shopper"])
    features = frequency_features("category", coalesce_zero("count"), split.week)
    return dense_counts.withColumns(features).drop("count")


def spending_aggregations(is_purchase: Column) -> list[Column]:
    """Return aggregates over `is_purchase` rows: mean price and the count `basket_size` uses."""
    return [
        F.avg(F.when(is_purchase, F.col("price"))).alias("average_price_per_shopper"),
        F.sum(F.when(is_purchase, 1)).alias("n_purchases"),
    ]


def basket_size(weeks: Column) -> Column:
    """Return mean purchases per grid week, counting weeks without a purchase as empty baskets."""
    return F.try_divide("n_purchases", F.size(weeks))


def spending(purchases: DataFrame, weeks: Column) -> DataFrame:
    """Compute each shopper's mean price and basket size from purchases spanning the grid `weeks`."""
    totals = purchases.groupBy("shopper").agg(*spending_aggregations(F.lit(True)))
    return totals.withColumn("average_basket_size", basket_size(weeks)).select(
        "shopper", *SPENDING_COLUMNS
    )


def variety(
    purchases: DataFrame, catalogue: Catalogue, by: Sequence[str] = ("shopper",)
) -> DataFrame:
    """Compute each shopper's distinct product and category counts and their reorder ratios."""
    product_counts = purchases.groupBy(*by, "product").count()
    category_counts = (
        catalogue.label(product_counts, "category")
        .groupBy(*by, "category")
        .agg(
            F.count("*").alias("products"),
            F.count_if(F.col("count") > 1).alias("repeated_products"),
            F.sum("count").alias("purchases"),
        )
    )
    n_reordered_categories = F.count(F.when(F.col("purchases") > 1, F.col("category")))
    return category_counts.groupBy(*by).agg(
        F.sum("products").alias("unique_products_per_shopper"),
        F.count("category").alias("unique_categories_per_shopper"),
        (F.sum("repeated_products") / F.sum("products")).alias(
            "ratio_of_reordered_products"
        ),
        F.try_divide(n_reordered_categories, F.count("category")).alias(
            "ratio_of_reordered_categories"
        ),
    )
