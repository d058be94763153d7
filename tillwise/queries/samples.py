"""Balanced samples of the week-shopper-product grid, with keys and labels but no features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.columns import KEY_COLUMNS
from tillwise.config import CHUNK_SIZE, FIRST_SPLIT_WEEK, SPLIT_WEEKS
from tillwise.operators import events, sampling
from tillwise.operators.catalogue import Catalogue, build_catalogue
from tillwise.operators.grid import Grid
from tillwise.operators.layout import materialize_by_shopper
from tillwise.operators.sampling import Draw
from tillwise.operators.split import Split, build_training_roster
from tillwise.sources.inputs import Inputs

LABELLED = [*KEY_COLUMNS, "target", "coupon"]


def negative_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of negatives each shopper contributes to their chunk's training set."""
    split = Split(FIRST_SPLIT_WEEK, CHUNK_SIZE)
    quotas = sampling.compute_grid_quotas(
        *_load_training_grid_inputs(spark, data_dir, split), Draw.within(split)
    )
    return quotas.select("shopper", "chunk", "kept", "negatives", "quota")


def downsample_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep training rows with a purchase or coupon, plus as many shopper-stratified negatives."""
    split = Split(FIRST_SPLIT_WEEK)
    activity, *grid_inputs = _load_training_grid_inputs(spark, data_dir, split)
    sampled = sampling.sample_negatives(
        materialize_by_shopper(activity), *grid_inputs, Draw.within(split)
    )
    return events.with_labels(sampling.build_sampled_cells(sampled)).select(*LABELLED)


def downsample_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each test week's purchase or coupon rows, plus as many shopper-stratified negatives."""
    inputs = Inputs(spark, data_dir)
    is_test_week = F.col("week").isin(*SPLIT_WEEKS)
    baskets = inputs.baskets.filter(is_test_week)
    coupons = inputs.coupons.filter(is_test_week)
    grid = Grid.of(baskets, inputs.shoppers, build_catalogue(inputs.products))
    sampled = sampling.downsample_by_week(events.activity(baskets, coupons), grid)
    return events.with_labels(sampled).select(*LABELLED)


def approx_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximately balanced training sample, weighted to correct for downsampling."""
    inputs = Inputs(spark, data_dir)
    split = Split(FIRST_SPLIT_WEEK)
    baskets = split.training(inputs.baskets)
    coupons = split.training(inputs.coupons)
    grid = Grid.of(baskets, inputs.shoppers, build_catalogue(inputs.products))
    return sampling.downsample_grid_approx(
        events.activity(baskets, coupons), grid
    ).select(*LABELLED, "weight")


def _load_training_grid_inputs(
    spark: SparkSession, data_dir: str, split: Split
) -> tuple[DataFrame, DataFrame, Catalogue]:
    inputs = Inputs(spark, data_dir)
    activity = split.training(events.activity(inputs.baskets, inputs.coupons))
    roster = build_training_roster(inputs.baskets, inputs.shoppers, split)
    return activity, roster, build_catalogue(inputs.products)
