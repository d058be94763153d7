"""Non-model baseline rankings that a trained model should outperform."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.values import coalesce_zero
from tillwise.operators.catalogue import Catalogue
from tillwise.operators.layout import union_all
from tillwise.operators.metrics import auc_of_counts
from tillwise.sources.scratch import materialize


def compute_baseline_auc(
    purchases: DataFrame,
    shoppers: DataFrame,
    catalogue: Catalogue,
    split_weeks: Sequence[int],
) -> DataFrame:
    """Compute the AUC of 'popularity', 'frequency' and 'recency' over all cells of each test week.

    Only shopper-product pairs with a purchase are read. A product's remaining cells are all
    negatives with the same score, so they are represented by a single count.
    """
    buyer_counts = materialize(
        _count_buyers_by_history(purchases, shoppers, catalogue, split_weeks)
    )
    listed_buyer_counts = buyer_counts.filter(F.col("n_rows") > 0)
    product_counts = (
        catalogue.rows.select(
            "product", F.explode(F.lit(list(split_weeks))).alias("split_week")
        )
        .join(buyer_counts, ["split_week", "product"], "left")
        .groupBy("split_week", "product")
        .agg(
            coalesce_zero(F.sum(F.col("frequency") * F.col("pairs"))).alias(
                "popularity"
            ),
            coalesce_zero(F.sum("positives")).alias("positives"),
            coalesce_zero(F.sum("n_rows")).alias("tallied"),
        )
        .withColumn("n_rows", shoppers.select(F.count("*")).scalar())
    )
    non_buyer_counts = product_counts.select(
        "split_week", (F.col("n_rows") - F.col("tallied")).alias("n_rows")
    )
    split_weeks_df = purchases.sparkSession.range(1).select(
        F.explode(F.lit(list(split_weeks))).alias("split_week")
    )

    # A null score means 'never bought' and ranks below all other scores.
    history_counts = union_all([listed_buyer_counts, non_buyer_counts, split_weeks_df])
    counts_by_baseline = {
        "popularity": union_all([product_counts, split_weeks_df]),
        "frequency": history_counts,
        "recency": history_counts,
    }
    score_counts = union_all(
        df.groupBy("split_week", F.col(baseline).cast("long").alias("score"))
        .agg(
            *[
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("n_rows", "positives")
            ]
        )
        .withColumn("baseline", F.lit(baseline))
        for baseline, df in counts_by_baseline.items()
    )
    return auc_of_counts(
        score_counts, ["split_week", "baseline"], small_groups=catalogue.is_small
    )


def _count_buyers_by_history(
    purchases: DataFrame,
    shoppers: DataFrame,
    catalogue: Catalogue,
    split_weeks: Sequence[int],
) -> DataFrame:
    """Count each product's buyers, total and listed, by split week, frequency and recency."""

    def build_history_struct(split_week: int) -> Column:
        is_before_split = F.col("week") < split_week
        return F.struct(
            F.lit(split_week).alias("split_week"),
            F.sum(F.when(is_before_split, 1)).alias("frequency"),
            F.max(F.when(is_before_split, F.col("week"))).alias("recency"),
            F.bool_or(F.col("week") == split_week).alias("bought"),
        )

    pair_histories = (
        catalogue.label(purchases, how="inner")
        .groupBy("shopper", "product")
        .agg(
            F.array(*[build_history_struct(week) for week in split_weeks]).alias(
                "histories"
            )
        )
        .join(
            shoppers.select("shopper", F.lit(True).alias("listed")), "shopper", "left"
        )
    )
    return (
        pair_histories.select("product", "listed", F.inline("histories"))
        .groupBy("split_week", "product", "frequency", "recency")
        .agg(
            F.count("*").alias("pairs"),
            F.count("listed").alias("n_rows"),
            F.count_if(F.col("listed") & F.col("bought")).alias("positives"),
        )
    )
