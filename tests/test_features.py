"""Example-based and invariant tests for the features, complementing the SQL comparison tests."""

import pytest
from pyspark.sql import functions as F

from tests.checks import assert_same_rows
from tests.tables import with_on_time_arrival, write_tables
from tillwise.columns import count_column_name
from tillwise.operators import events
from tillwise.operators.catalogue import priced_products
from tillwise.operators.features import FeatureBuilder
from tillwise.operators.panel import Panel
from tillwise.operators.split import Split
from tillwise.plans.assortment import Assortment
from tillwise.queries import features
from tillwise.sources.inputs import Inputs

GRID_WEEKS = [70, 71, 75, 76, 80, 84, 85]
PURCHASE_FLAGS = [0, 0, 1, 0, 1, 1, 0]


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    """Shopper 1 buys product 1 per PURCHASE_FLAGS. Shopper 2 buys product 2 in every grid week."""
    baskets = [(week, 2, 2, 50) for week in [*GRID_WEEKS, 86]]
    baskets += [
        (week, 1, 1, 1000)
        for week, purchased in zip(GRID_WEEKS, PURCHASE_FLAGS)
        if purchased
    ]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        baskets=with_on_time_arrival(*baskets),
        coupons=with_on_time_arrival((86, 2, 1, 20)),
        shoppers=[(1,), (2,)],
        products=[(1, 0, None), (2, 0, None), (3, 1, None)],
    )


@pytest.fixture(scope="module")
def example(spark, example_dir):
    return Assortment.shelved(Inputs(spark, example_dir)).panel()


def collect_ordered_values(df, column: str) -> list:
    ordered_df = df.filter("shopper = 1 AND product = 1").orderBy("week")
    return [row[column] for row in ordered_df.collect()]


def collect_by_shopper_product(df) -> dict:
    return {(row.shopper, row.product): row for row in df.collect()}


def test_recency_counts_grid_weeks(spark, example_dir):
    df = features.weeks_since_product(spark, example_dir)
    assert collect_ordered_values(df, "weeks_since_prior_product_order") == [
        1,
        2,
        3,
        1,
        2,
        1,
        1,
    ]


def test_rolling_count_is_zero_until_window_is_full(spark, example_dir):
    df = features.rolling_product_counts(spark, example_dir)
    assert collect_ordered_values(df, "count_of_product_order_last_3_weeks") == [
        0,
        0,
        0,
        1,
        1,
        2,
        2,
    ]


def test_holdout_features_with_default_config(example):
    rows = collect_by_shopper_product(FeatureBuilder.at(example, Split(86)).test_rows())
    assert (rows[2, 1].coupon, rows[2, 1].target, rows[2, 1].price) == ("Yes", 0, 800)
    assert rows[2, 2].weeks_since_prior_product_order == 2
    assert (rows[2, 2].coupon_in_same_category, rows[2, 2].c_cat_0) == ("No", 1)
    assert rows[1, 1].c_cat_0 is None
    assert rows[1, 1].average_basket_size == pytest.approx(3 / 7)
    assert rows[1, 1].ratio_product_count == pytest.approx(3 / 86)


def test_holdout_features_with_reset_recency_and_coupon_flags(example):
    split = Split(86, reset_recency=True, flag_test_coupons=True)
    rows = collect_by_shopper_product(FeatureBuilder.at(example, split).test_rows())
    assert rows[2, 2].weeks_since_prior_product_order == 1
    assert rows[1, 1].weeks_since_prior_product_order == 2
    assert [rows[2, product].coupon_in_same_category for product in (2, 3)] == [
        "Yes",
        "No",
    ]


def test_fill_calendar_includes_empty_weeks(example):
    row = collect_by_shopper_product(
        FeatureBuilder.at(example, Split(86, fill_calendar=True)).test_rows()
    )[1, 1]
    assert row.average_basket_size == pytest.approx(3 / 16)
    assert [
        row[count_column_name("product", window_size)] for window_size in (3, 15, 30)
    ] == [1, 3, 0]


def test_negative_rate_is_sampled_fraction_of_empty_grid_cells(example):
    builder = FeatureBuilder.at(example, Split(86))
    assert builder.negative_rate(builder.training_rows()) == pytest.approx(
        10 / (7 * 2 * 3 - 10)
    )


def test_prediction_rows_accept_arbitrary_coupons_per_shopper(spark, example):
    coupons = [(1, 1, 15), (1, 1, 30), (1, 2, 20), (2, 3, 25), (2, 99, 25), (77, 1, 25)]
    coupons_df = spark.createDataFrame(
        coupons, "shopper long, product long, discount int"
    )
    rows = collect_by_shopper_product(
        FeatureBuilder.at(example, Split(90)).prediction_rows(coupons_df)
    )
    assert len(rows) == 6
    assert (rows[1, 1].discount, rows[1, 1].price, rows[1, 1].c_cat_0) == (30, 700, 2)
    assert (rows[2, 1].coupon, rows[2, 1].coupon_in_same_category) == ("No", "No")
    assert (rows[2, 1].c_cat_0, rows[2, 1].c_cat_1) == (0, 1)


def test_future_weeks_do_not_leak_into_training_rows(awkward):
    def build_training_rows(baskets_df, coupons_df):
        activity = events.activity(baskets_df, coupons_df)
        catalogue = priced_products(awkward.products, awkward.baskets)
        panel = Panel(activity, awkward.shoppers, catalogue)
        return FeatureBuilder.at(panel, Split(86, chunk_size=100)).training_rows()

    before_test_week = F.col("week") < 86
    assert_same_rows(
        build_training_rows(awkward.baskets, awkward.coupons),
        build_training_rows(
            awkward.baskets.filter(before_test_week),
            awkward.coupons.filter(before_test_week),
        ),
    )


def test_batched_splits_may_differ_only_in_week(example):
    with pytest.raises(ValueError, match="only in their week"):
        FeatureBuilder.at_each(example, [Split(86), Split(87, chunk_size=100)])
