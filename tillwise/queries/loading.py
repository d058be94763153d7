"""Queries that validate, deduplicate and ingest the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import FIRST_SPLIT_WEEK, HOLDOUT_WEEK, SPLIT_WEEKS
from tillwise.operators import hindsight, quality
from tillwise.operators.catalogue import build_catalogue
from tillwise.plans import loading
from tillwise.sources.inputs import Inputs
from tillwise.sources.stored import Workspace

# Arrival-time boundaries that split the basket history into incremental batches.
DELIVERY_CUTOFFS = ("2024-01-01", "2024-07-01")


def load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the purchase table, deduplicating by key and keeping the highest price."""
    return loading.ingest_purchases(Inputs(spark, data_dir), Workspace.temporary(spark))


def load_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the offer table, deduplicating by key and keeping the highest discount."""
    return loading.ingest_offers(Inputs(spark, data_dir), Workspace.temporary(spark))


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the basket and coupon rows that violate each rule on keys, IDs and amounts."""
    inputs = Inputs(spark, data_dir)
    baskets, coupons = (
        inputs.read(table, thorough=True) for table in ("baskets", "coupons")
    )
    return quality.count_input_violations(
        baskets, coupons, inputs.shoppers, build_catalogue(inputs.products)
    )


def merge_late_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge basket batches in arrival order and return the current price of each purchase."""
    prices = loading.CurrentPrices(Workspace.temporary(spark))
    baskets = Inputs(spark, data_dir).read("baskets", thorough=True)
    for batch_id, batch_df in enumerate(
        loading.split_by_arrival_time(baskets, DELIVERY_CUTOFFS), start=1
    ):
        prices.merge(batch_df, batch_id)
    return prices.read()


def history_weekly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each test week into the shopper-product history and return the result.

    The last week is submitted twice to simulate a retry; the upsert is idempotent.
    """
    baskets = Inputs(spark, data_dir).baskets
    history = loading.PairHistory(Workspace.temporary(spark))
    history.build(baskets, FIRST_SPLIT_WEEK)
    for week in (*SPLIT_WEEKS, HOLDOUT_WEEK):
        history.merge_week(baskets, week)
    return history.read()


def late_rows_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history features changed by late-arriving rows, for every split week."""
    return hindsight.compute_restatements(
        Inputs(spark, data_dir).read("baskets", thorough=True)
    )
