"""Queries that return the streaming output tables after all input files are processed.

Queries that use `replay_history` ingest the history in two batches, with a restart in between.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.inputs import Inputs
from tillwise.sources.stored import Workspace
from tillwise.streaming.backfill import process_available_files, replay_history
from tillwise.streaming.offers import LiveOfferScores, LiveRedemptions
from tillwise.streaming.purchases import (
    LiveBaskets,
    LiveCategoryWindows,
    LivePrices,
    LiveProductHistory,
    LivePurchases,
)


def stream_purchase_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the basket stream into the purchase table, with each purchase's arrival delay."""
    return replay_history(
        LivePurchases(Inputs(spark, data_dir), Workspace.temporary(spark))
    )


def stream_original_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each product's highest and lowest price from the basket stream."""
    return process_available_files(
        LivePrices(Inputs(spark, data_dir), Workspace.temporary(spark))
    )


def stream_basket_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate out-of-order and late-arriving rows into weekly baskets."""
    return process_available_files(
        LiveBaskets(Inputs(spark, data_dir), Workspace.temporary(spark))
    )


def stream_basket_coupon_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the coupon and basket streams to flag whether each offer was redeemed."""
    return replay_history(
        LiveRedemptions(Inputs(spark, data_dir), Workspace.temporary(spark))
    )


def stream_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track purchase count, reorder flag and recency per shopper and product from the stream."""
    return replay_history(
        LiveProductHistory(Inputs(spark, data_dir), Workspace.temporary(spark))
    )


def stream_category_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per shopper and category in sliding windows, updating for late rows."""
    return process_available_files(
        LiveCategoryWindows(Inputs(spark, data_dir), Workspace.temporary(spark))
    )


def stream_offer_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming offer with its redemption probability and expected revenue."""
    return process_available_files(
        LiveOfferScores(Inputs(spark, data_dir), Workspace.temporary(spark))
    )
