"""Clean and deduplicate raw basket and coupon rows into purchases and offers.

A purchase or an offer is a distinct (week, shopper, product) key with no nulls. Raw rows are
deduplicated on the full key, with map-side aggregation, before any grouping by shopper. This
limits the data skew from a shared store card or a heavily duplicated row that accounts for a
large share of the input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.columns import KEY_COLUMNS
from tillwise.functions.values import coalesce_zero, to_yes_no
from tillwise.operators.layout import union_all

# The non-key columns of an activity row.
FACT_COLUMNS = ["target", "price", "offered", "discount"]

# SQL expressions that merge several `aggregate_purchase_weeks` results, deduplicating the weeks.
MERGE_WEEKS_EXPRS = {
    "weeks": "sort_array(array_distinct(flatten(collect_list(weeks))))"
}


def has_complete_key() -> Column:
    return (
        F.col("week").isNotNull()
        & F.col("shopper").isNotNull()
        & F.col("product").isNotNull()
    )


def drop_null_keys(raw_df: DataFrame) -> DataFrame:
    """Drop rows with a null in any key column. Duplicates are kept."""
    return raw_df.filter(has_complete_key())


def rejected(raw_df: DataFrame) -> DataFrame:
    """Return rows with a null key column, adding a `reason` such as 'null_week,null_product'."""
    reasons = [F.when(F.col(name).isNull(), f"null_{name}") for name in KEY_COLUMNS]
    return raw_df.filter(~has_complete_key()).withColumn(
        "reason", F.concat_ws(",", *reasons)
    )


def deduplicate_events(raw_df: DataFrame, value_column: str) -> DataFrame:
    """Return one row per key, with the maximum of `value_column` and the source row count."""
    return (
        drop_null_keys(raw_df)
        .groupBy(*KEY_COLUMNS)
        .agg(F.max(value_column).alias(value_column), F.count("*").alias("source_rows"))
    )


def purchases(baskets: DataFrame) -> DataFrame:
    """Return one row per purchase, with the highest price paid and `target` set to 1."""
    return deduplicate_events(baskets, "price").select(
        *KEY_COLUMNS, "price", F.lit(1).alias("target")
    )


def offers(coupons: DataFrame) -> DataFrame:
    """Return one row per offer, with its highest discount."""
    return deduplicate_events(coupons, "discount").select(*KEY_COLUMNS, "discount")


def to_fact_rows(baskets: DataFrame, coupons: DataFrame) -> DataFrame:
    """Union basket and coupon rows, batch or streaming, into the schema for `fact_aggregations`."""
    purchase_rows = drop_null_keys(baskets).withColumns(
        {"target": F.lit(1), "offered": F.lit(False)}
    )
    offer_rows = drop_null_keys(coupons).withColumns(
        {"target": F.lit(0), "offered": F.lit(True)}
    )
    return union_all([purchase_rows, offer_rows]).select(*KEY_COLUMNS, *FACT_COLUMNS)


def fact_aggregations() -> list[Column]:
    return [F.max(name).alias(name) for name in FACT_COLUMNS]


def activity(baskets: DataFrame, coupons: DataFrame) -> DataFrame:
    """Return one row per key with a purchase, an offer or both.

    Equivalent to a full outer join of purchases and offers, but needs only one aggregation.
    """
    return (
        to_fact_rows(baskets, coupons).groupBy(*KEY_COLUMNS).agg(*fact_aggregations())
    )


def with_labels(cells: DataFrame) -> DataFrame:
    """Derive `target`, `coupon` and `discount` from facts, which are null if there is no event."""
    return cells.withColumns(
        {
            "target": coalesce_zero("target"),
            "coupon": to_yes_no(F.col("offered")),
            "discount": coalesce_zero("discount"),
        }
    )


def aggregate_baskets(purchases_df: DataFrame) -> DataFrame:
    """Aggregate purchases by week and shopper into a product list, basket size and basket value."""
    return purchases_df.groupBy("week", "shopper").agg(
        F.sort_array(F.collect_list("product")).cast("array<string>").alias("products"),
        F.count("*").cast("int").alias("basket_size"),
        coalesce_zero(F.sum("price")).alias("basket_value"),
    )


def aggregate_purchase_weeks(baskets: DataFrame) -> DataFrame:
    """Collect the distinct purchase `weeks` of each shopper and product, in ascending order."""
    weeks = F.sort_array(F.collect_set("week")).alias("weeks")
    return drop_null_keys(baskets).groupBy("shopper", "product").agg(weeks)
