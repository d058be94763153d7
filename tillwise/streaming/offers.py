"""Streaming tables derived from the coupon stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.columns import KEY_COLUMNS
from tillwise.coupons import response
from tillwise.functions.values import coalesce_zero
from tillwise.operators import events
from tillwise.operators.layout import (
    repartition_by_shopper,
    join_copartitioned,
    materialize_by_shopper,
)
from tillwise.sources.inputs import Inputs
from tillwise.sources.stored import Workspace
from tillwise.streaming.live import StreamingTable, is_batch_pending


class LiveRedemptions(StreamingTable):
    """One row per offer, with its matching purchase if any. Either event may arrive first."""

    name = "live_redemptions"
    feeds = ("baskets", "coupons")

    def __init__(self, inputs: Inputs, workspace: Workspace):
        super().__init__(inputs, workspace)
        self.activity = self.part("activity")

    def changes(self, baskets_df: DataFrame, coupons_df: DataFrame) -> DataFrame:
        return events.to_fact_rows(baskets_df, coupons_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Keep unmatched purchases in `activity`, since their offer may arrive later.
        if is_batch_pending(self.activity, batch_id):
            merge_exprs = {name: f"max({name})" for name in events.FACT_COLUMNS}
            self.activity.upsert(batch_df, KEY_COLUMNS, merge_exprs, batch_id=batch_id)

    def read(self) -> DataFrame:
        offers_df = self.activity.read().filter("offered")
        return offers_df.selectExpr(
            *KEY_COLUMNS, "discount", "target = 1 AS redeemed", "price"
        )


class LiveOfferScores(StreamingTable):
    """Redemption probability and expected revenue per offer, from the stored response model."""

    name = "live_offer_scores"
    feeds = ("coupons",)

    def __init__(self, inputs: Inputs, workspace: Workspace):
        super().__init__(inputs, workspace)
        weights_df = inputs.read("response_model")
        self.catalogue = response.scored_products(
            inputs.products, weights_df, inputs.baskets
        )
        self.history = materialize_by_shopper(
            events.aggregate_purchase_weeks(inputs.baskets)
        )
        self.table = self.part("scores")

    def changes(self, coupons_df: DataFrame) -> DataFrame:
        return self.catalogue.label(
            events.drop_null_keys(coupons_df), how="inner"
        ).select(*KEY_COLUMNS, "discount")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.table, batch_id):
            # Keep the score with the highest discount (the first struct field) for each offer.
            scores_df = self._score(events.offers(batch_df))
            self.table.upsert(
                scores_df, KEY_COLUMNS, {"score": "max(score)"}, batch_id=batch_id
            )

    def read(self) -> DataFrame:
        scores_df = self.table.read().select(*KEY_COLUMNS, "score.*")
        return scores_df.withColumn("discount", coalesce_zero("discount"))

    def _score(self, offers_df: DataFrame) -> DataFrame:
        """Score offers, co-partitioning them by shopper to avoid reshuffling the stored history."""
        week = F.col("week")
        discount = coalesce_zero("discount")
        covered = F.lit(True)
        map_entries = F.collect_list(F.struct("product", "weeks"))
        matched_history_df = self.history.join(
            repartition_by_shopper(offers_df), "shopper", "left_semi"
        )
        shopper_history_df = matched_history_df.groupBy("shopper").agg(
            F.map_from_entries(map_entries).alias("bought")
        )
        purchase_weeks = F.try_element_at("bought", F.col("product"))
        prior_purchase_count = F.array_size(
            F.filter(purchase_weeks, lambda purchase_week: purchase_week < week)
        )
        score = F.struct(
            "discount",
            response.probability(discount, covered).alias("probability"),
            response.revenue(discount, covered).alias("expected_revenue"),
        )
        return (
            join_copartitioned(repartition_by_shopper(offers_df), shopper_history_df)
            .withColumn(
                "history", coalesce_zero(F.when(week >= 1, prior_purchase_count / week))
            )
            .join(self.catalogue.lookup(), "product")
            .select(*KEY_COLUMNS, score.alias("score"))
        )
