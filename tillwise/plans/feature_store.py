"""Build and store the feature tables for one split, for use outside the purchase model."""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.columns import COUPON_COUNT_COLUMNS, ID_COLUMNS
from tillwise.functions.values import coalesce_zero
from tillwise.operators import events, history, offers
from tillwise.operators.catalogue import priced_products
from tillwise.operators.layout import union_all
from tillwise.operators.split import Split, build_week_calendar
from tillwise.session import run_in_parallel
from tillwise.sources.inputs import Inputs
from tillwise.sources.scratch import materialize
from tillwise.sources.stored import Workspace


def write_feature_tables(
    inputs: Inputs, workspace: Workspace, split_week: int
) -> dict[str, DataFrame]:
    """Write the thirteen feature tables to `features/<name>` and return the stored tables."""
    tables = build_feature_tables(
        inputs.baskets, inputs.coupons, inputs.products, split_week
    )

    def write_table(name: str) -> DataFrame:
        return workspace.table("features", name).write(tables[name])

    return dict(zip(tables, run_in_parallel(inputs.spark, write_table, tables)))


def read_feature_table(workspace: Workspace, name: str) -> DataFrame:
    return workspace.table("features", name).read()


def build_feature_tables(
    baskets: DataFrame, coupons: DataFrame, products: DataFrame, split_week: int
) -> dict[str, DataFrame]:
    """Map each feature name to a DataFrame containing the feature and its key columns.

    Features that share keys are computed together.
    """
    split = Split(split_week)
    catalogue = priced_products(products, baskets)
    purchases = materialize(events.purchases(split.training(baskets)))
    feature_groups = [
        history.product_history(purchases, split),
        history.category_history(purchases, catalogue, split),
        history.spending(purchases, build_week_calendar(purchases).scalar()),
        history.variety(purchases, catalogue),
    ]
    tables = {}
    for group_df in run_in_parallel(baskets.sparkSession, materialize, feature_groups):
        keys = [name for name in group_df.columns if name in ID_COLUMNS]
        tables |= {
            name: group_df.select(*keys, name)
            for name in group_df.columns
            if name not in keys
        }
    discounts = offers.category_discounts(events.offers(coupons), catalogue, split)
    return tables | {
        "coupon_in_same_category": offers.category_flags(coupons, catalogue, split),
        "avg_categorical_discount": discounts.drop("valued_offers"),
        "coupon_category_counts": offers.category_counts(coupons, catalogue, split),
    }


def summarize_feature_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and sum of non-null values for each feature table."""
    return union_all(
        df.agg(
            F.lit(name).alias("feature"),
            F.count("*").alias("n_rows"),
            F.count_if(_feature_value(name).isNull()).alias("null_rows"),
            coalesce_zero(F.sum(_feature_value(name).cast("double"))).alias("total"),
        )
        for name, df in tables.items()
    )


def _feature_value(table_name: str) -> Column:
    if table_name == "coupon_category_counts":
        return reduce(add, map(F.col, COUPON_COUNT_COLUMNS))
    return (
        F.col(table_name) == "Yes"
        if table_name == "coupon_in_same_category"
        else F.col(table_name)
    )
