"""Queries for individual features, each at its own grain.

Training weeks are those before the first split week.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.columns import (
    KEY_COLUMNS,
    RECENCY_COLUMNS,
    ROLLING_COUNT_COLUMNS,
    count_column_names,
    recency_column_name,
)
from tillwise.config import CHUNK_SIZE, FIRST_SPLIT_WEEK
from tillwise.operators import events, hindsight, history, offers, timing
from tillwise.operators.catalogue import (
    build_catalogue,
    compute_original_prices,
    priced_products,
)
from tillwise.operators.grid import Grid
from tillwise.operators.layout import union_all
from tillwise.operators.split import (
    Split,
    build_week_calendar,
    split_events,
    build_training_roster,
)
from tillwise.plans import feature_store
from tillwise.sources.inputs import Inputs
from tillwise.sources.stored import Workspace

SPLIT = Split(FIRST_SPLIT_WEEK)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases and offers for shoppers in the `shoppers` table, tagged 'train' or 'test'."""
    inputs = Inputs(spark, data_dir)
    catalogue = build_catalogue(inputs.products)
    splits_by_table = split_events(
        inputs.baskets, inputs.coupons, inputs.shoppers, catalogue, SPLIT
    )
    tagged_df = union_all(
        df.withColumns({"table_name": F.lit(table_name), "role": F.lit(role)})
        for table_name, train_test in splits_by_table.items()
        for role, df in train_test._asdict().items()
    )
    return tagged_df.select(
        "table_name", *KEY_COLUMNS, "role", "category", "price", "discount", "target"
    )


def chunk_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's training grid weeks, numbered from 1.

    A missing week shifts all of that chunk's timing features.
    """
    split = Split(FIRST_SPLIT_WEEK, CHUNK_SIZE)
    baskets = split.scoped(split.training(Inputs(spark, data_dir).baskets))
    weeks = build_week_calendar(baskets, split.scope).select(
        "chunk", F.posexplode("weeks")
    )
    return weeks.selectExpr("chunk", "col AS week", "pos + 1 AS week_no")


def basket_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases into a sorted product list per shopper and week."""
    purchases = events.purchases(Inputs(spark, data_dir).baskets)
    return events.aggregate_baskets(purchases).drop("basket_value")


def original_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's undiscounted price, defined as the maximum price paid."""
    return compute_original_prices(Inputs(spark, data_dir).baskets)


def combine_basket_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of purchases and offers on week, shopper and product."""
    inputs = Inputs(spark, data_dir)
    labelled_df = events.with_labels(events.activity(inputs.baskets, inputs.coupons))
    categorized_df = build_catalogue(inputs.products).label(labelled_df, "category")
    return categorized_df.select(
        *KEY_COLUMNS, "category", "target", "price", "coupon", "discount"
    )


def shopper_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly purchase rate and reorder flag per shopper and product in training weeks."""
    return history.product_history(
        events.purchases(Inputs(spark, data_dir).baskets), SPLIT
    )


def shopper_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly purchase rate per shopper and category in training weeks.

    Includes categories the shopper never purchased from.
    """
    inputs = Inputs(spark, data_dir)
    purchases = events.purchases(inputs.baskets)
    return history.category_history(purchases, build_catalogue(inputs.products), SPLIT)


def shopper_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shopper's mean price and mean weekly basket size in training weeks."""
    baskets = SPLIT.training(Inputs(spark, data_dir).baskets)
    return history.spending(
        events.purchases(baskets), build_week_calendar(baskets).scalar()
    )


def shopper_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shopper's distinct product and category counts and their reorder ratios."""
    inputs = Inputs(spark, data_dir)
    purchases = events.purchases(SPLIT.training(inputs.baskets))
    return history.variety(purchases, build_catalogue(inputs.products))


def coupon_in_same_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each (training week, shopper, category) for which a coupon was offered."""
    inputs = Inputs(spark, data_dir)
    return offers.category_flags(
        inputs.coupons, build_catalogue(inputs.products), SPLIT
    )


def avg_categorical_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean coupon discount amount per category in training weeks."""
    return _compute_category_discounts(Inputs(spark, data_dir), SPLIT).drop(
        "valued_offers"
    )


def chunk_category_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean coupon discount amount per shopper chunk and category in training weeks."""
    return _compute_category_discounts(
        Inputs(spark, data_dir), Split(FIRST_SPLIT_WEEK, CHUNK_SIZE)
    )


def coupon_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count coupons per shopper and week, pivoted into one column per category."""
    inputs = Inputs(spark, data_dir)
    return offers.category_counts(
        inputs.coupons, build_catalogue(inputs.products), SPLIT
    )


def feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the thirteen feature tables and return the row count, null count and sum of each."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.temporary(spark)
    stored_tables = feature_store.write_feature_tables(inputs, workspace, SPLIT.week)
    return feature_store.summarize_feature_tables(stored_tables)


def weeks_since_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count grid weeks since the last purchase per training week, shopper and product."""
    timing_df = _build_training_timing_features(Inputs(spark, data_dir), "product")
    target = F.col("purchases").cast("int").alias("target")
    return timing_df.select(*KEY_COLUMNS, target, recency_column_name("product"))


def weeks_since_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count grid weeks since the last purchase per training week, shopper and category."""
    timing_df = _build_training_timing_features(Inputs(spark, data_dir), "category")
    purchase_flag = (F.col("purchases") > 0).cast("int").alias("bought")
    return timing_df.select(
        "week", "shopper", "category", purchase_flag, recency_column_name("category")
    )


def rolling_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling purchase counts per training week, shopper and product."""
    timing_df = _build_training_timing_features(Inputs(spark, data_dir), "product")
    return timing_df.select(*KEY_COLUMNS, *count_column_names("product"))


def rolling_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current-week and rolling purchase counts per training week, shopper and category."""
    return _build_training_timing_features(Inputs(spark, data_dir), "category").drop(
        recency_column_name("category")
    )


def weeks_since_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test-week product and category recency, carried forward from the last training week."""
    timing_df = _build_test_timing_features(Inputs(spark, data_dir)).dropna(
        subset=RECENCY_COLUMNS
    )
    return timing_df.select("shopper", "product", "category", *RECENCY_COLUMNS)


def rolling_test_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling product and category purchase counts over the weeks before the test week."""
    timing_df = _build_test_timing_features(Inputs(spark, data_dir))
    return timing_df.select("shopper", "product", "category", *ROLLING_COUNT_COLUMNS)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute history features for each purchase and offer using only data from earlier weeks."""
    inputs = Inputs(spark, data_dir)
    return hindsight.build_point_in_time_features(
        inputs.baskets, inputs.coupons, build_catalogue(inputs.products)
    )


def _compute_category_discounts(inputs: Inputs, split: Split) -> DataFrame:
    catalogue = priced_products(inputs.products, inputs.baskets)
    return offers.category_discounts(events.offers(inputs.coupons), catalogue, split)


def _build_training_timing_features(inputs: Inputs, level: str) -> DataFrame:
    baskets = SPLIT.training(inputs.baskets)
    grid = Grid.of(baskets, inputs.shoppers, build_catalogue(inputs.products))
    dimension = grid.catalogue if level == "product" else grid.catalogue.categories
    purchases = grid.catalogue.label(events.purchases(baskets), "category")
    return timing.build_dense_timing_features(purchases, grid, dimension)


def _build_test_timing_features(inputs: Inputs) -> DataFrame:
    purchases = events.purchases(SPLIT.training(inputs.baskets))
    roster = build_training_roster(inputs.baskets, inputs.shoppers, SPLIT)
    return timing.build_split_week_cells(
        purchases, roster, build_catalogue(inputs.products), SPLIT
    )
