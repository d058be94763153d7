import pytest
from pyspark.sql import functions as F

from tests.checks import assert_same_rows, run_sql
from tillwise.plans import feature_store, issuing, loading
from tillwise.queries import features_sql, loading_sql


def test_each_raw_row_is_ingested_or_quarantined_exactly_once(awkward, workspace):
    loading.ingest_purchases(awkward, workspace)
    purchases_df = loading.ingest_purchases(awkward, workspace)
    rejection_counts = dict(
        workspace.table("rejected_purchases").read().groupBy("reason").count().collect()
    )
    assert rejection_counts == {
        "null_week": 2,
        "null_shopper": 2,
        "null_product": 2,
        "null_week,null_shopper,null_product": 2,
    }
    assert (
        purchases_df.agg(F.sum("source_rows")).first()[0] + 8 == awkward.baskets.count()
    )


def test_batch_merge_is_idempotent_and_order_independent(awkward, workspace):
    batches = loading.split_by_arrival_time(
        awkward.baskets, ["2024-01-01", "2024-07-01"]
    )
    prices = loading.CurrentPrices(workspace)
    for batch_id in (3, 1, 2, 1):
        prices.merge(batches[batch_id - 1], batch_id)
    assert_same_rows(
        prices.read(), run_sql(awkward.folder, loading_sql.MERGE_LATE_BASKETS)
    )


def test_history_merge_rejects_skipped_week(awkward, workspace):
    history = loading.PairHistory(workspace)
    history.build(awkward.baskets, 86)
    with pytest.raises(ValueError, match="week 86 has to be merged before week 87"):
        history.merge_week(awkward.baskets, 87)


def test_remerging_week_counts_late_arriving_purchases_once(awkward, workspace):
    history = loading.PairHistory(workspace)
    on_time_df = awkward.baskets.filter("shopper <> 0 OR week NOT IN (40, 86)")
    history.build(on_time_df, 86)
    for week in (86, 87, 88, 89):
        history.merge_week(on_time_df, week)
    for week in (86, 40, 86):
        history.merge_week(awkward.baskets, week)
    assert_same_rows(
        history.read(), run_sql(awkward.folder, loading_sql.HISTORY_WEEKLY_UPSERT)
    )


def test_rerun_overwrites_feature_tables(awkward, workspace):
    feature_store.write_feature_tables(awkward, workspace, 40)
    assert len(feature_store.write_feature_tables(awkward, workspace, 86)) == 13
    expected = run_sql(awkward.folder, features_sql.SHOPPER_PRODUCT_HISTORY)
    actual_df = feature_store.read_feature_table(workspace, "ratio_product_count")
    assert_same_rows(actual_df, expected.drop_columns("reordered_product"))


def test_republishing_overwrites_coupon_slots(spark, awkward, workspace):
    def publish(*coupons):
        assignments_df = spark.createDataFrame(
            coupons, "shopper long, slot int, product long, discount int"
        )
        return issuing.publish(assignments_df, awkward, workspace)

    initial_count = publish((1, 0, 5, 15), (1, 1, 7, 20)).count()
    republished_df = publish((1, 0, 2, 30))
    issued_df = republished_df.filter("status = 'issued'").select(
        "shopper", "coupon", "product", "discount"
    )
    assert list(map(tuple, issued_df.collect())) == [(1, 0, 2, 30)]
    assert republished_df.count() == initial_count
