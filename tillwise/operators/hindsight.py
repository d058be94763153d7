"""Point-in-time features, and restatements caused by late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.columns import KEY_COLUMNS
from tillwise.config import PREDICTION_WEEK
from tillwise.functions.periods import prior_weeks_window, timestamp_to_week
from tillwise.functions.values import coalesce_zero
from tillwise.operators import events
from tillwise.operators.catalogue import Catalogue
from tillwise.operators.layout import broadcast_if_small


def build_point_in_time_features(
    baskets: DataFrame, coupons: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Build history features for every purchase and offer, using strictly earlier weeks only.

    The windows run over weekly aggregates, so each partition has at most weeks x categories
    rows, regardless of product or shopper skew.
    """
    activity = events.activity(baskets, coupons)
    # The struct is a null-safe join key, so unlisted products join as one extra category.
    categorized_activity = catalogue.label(activity, "category").withColumn(
        "shelf", F.struct("category")
    )
    weekly_totals = categorized_activity.groupBy("shopper", "shelf", "week").agg(
        F.sum("target").alias("bought"),
        F.sum("price").alias("spent"),
        F.count("price").alias("priced"),
    )
    category_purchases = coalesce_zero(
        F.sum("bought").over(prior_weeks_window("shopper", "shelf"))
    )
    total_spent, n_priced = (
        F.sum(name).over(prior_weeks_window("shopper")) for name in ("spent", "priced")
    )
    shopper_stats = weekly_totals.withColumn(
        "average_price", F.try_divide(total_spent, n_priced)
    ).withColumn(
        "category_purchases",
        F.when(F.col("shelf.category").isNotNull(), category_purchases),
    )

    prices = (
        events.to_fact_rows(baskets, coupons)
        .groupBy("product", "week")
        .agg(F.max("price").alias("highest"))
        .withColumn("known_price", F.max("highest").over(prior_weeks_window("product")))
    )
    pair_window = prior_weeks_window("shopper", "product")
    last_purchase_week = F.max(F.when(F.col("target") == 1, F.col("week"))).over(
        pair_window
    )
    return (
        categorized_activity.join(shopper_stats, ["shopper", "shelf", "week"])
        .join(broadcast_if_small(prices), ["product", "week"])
        .select(
            *KEY_COLUMNS,
            "target",
            coalesce_zero(F.sum("target").over(pair_window)).alias("product_purchases"),
            "category_purchases",
            (F.col("week") - last_purchase_week).alias("weeks_since_purchase"),
            "known_price",
            "average_price",
        )
    )


def compute_restatements(
    baskets: DataFrame, last_split_week: int = PREDICTION_WEEK
) -> DataFrame:
    """Find the purchase counts that were understated at a split week due to late-arriving rows.

    A purchase is missing from every split after its own week, up to and including its arrival week.
    """
    arrival_week = timestamp_to_week(F.min("loaded_at")).alias("arrival")
    arrivals = events.drop_null_keys(baskets).groupBy(*KEY_COLUMNS).agg(arrival_week)
    first_week = F.greatest("week", F.lit(0)) + 1
    last_week = F.least("arrival", F.lit(last_split_week))
    affected_weeks = F.when(first_week <= last_week, F.sequence(first_week, last_week))
    pairs = (
        arrivals.filter(F.col("week") < last_split_week)
        .groupBy("shopper", "product")
        .agg(
            F.collect_list(F.struct("week", "arrival")).alias("purchases"),
            F.array_distinct(F.flatten(F.collect_list(affected_weeks))).alias(
                "split_weeks"
            ),
        )
    )
    split_week = F.col("split_week")
    prior_purchases = F.filter("purchases", lambda purchase: purchase.week < split_week)
    loaded_purchases = F.filter(
        prior_purchases, lambda purchase: purchase.arrival < split_week
    )
    known_count = F.col("known_purchases")
    final_count = F.col("final_purchases")
    return (
        pairs.withColumn("split_week", F.explode("split_weeks"))
        .withColumn("known_purchases", F.size(loaded_purchases).cast("long"))
        .withColumn("final_purchases", F.size(prior_purchases).cast("long"))
        .select(
            split_week,
            "shopper",
            "product",
            known_count,
            final_count,
            (known_count / split_week).alias("known_ratio"),
            (final_count / split_week).alias("final_ratio"),
            ((final_count > 1) & (known_count <= 1)).alias("reorder_flipped"),
        )
    )
