"""Check that approximate aggregates stay within their stated error bounds."""

import numpy as np
import pytest

from tests.checks import assert_same_rows, run_sql
from tillwise.operators import sketches
from tillwise.queries import (
    evaluation,
    evaluation_sql,
    reports,
    reports_sql,
    streams_sql,
)


def test_distinct_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    for query, sql in [
        (reports.approx_shopper_variety, reports_sql.EXACT_SHOPPER_VARIETY),
        (reports.approx_product_reach, reports_sql.EXACT_PRODUCT_REACH),
    ]:
        actual_df = query(spark, awkward_dir)
        renamed_df = actual_df.toDF(
            *[name.removeprefix("approx_") for name in actual_df.columns]
        )
        assert_same_rows(renamed_df, run_sql(awkward_dir, sql))


def test_reach_is_within_tolerance_above_sketch_capacity(spark):
    # Each week has 60,000 shoppers, half of whom overlap with the previous week.
    baskets_df = spark.range(180_000).selectExpr(
        "int(id div 60000) AS week",
        "id - 30000 * (id div 60000) AS shopper",
        "1L AS product",
    )
    reach = (
        sketches.estimate_product_reach(baskets_df, spans=[2], last_week=9)
        .orderBy("week")
        .collect()
    )
    assert [row.week for row in reach] == [1, 2, 3, 4]
    expected = [60_000, 90_000, 90_000, 60_000]
    assert [row.approx_shoppers for row in reach] == pytest.approx(expected, rel=0.04)


def test_basket_percentiles_are_observed_values_within_rank_error(spark, medium_dir):
    baskets_by_week = (
        run_sql(medium_dir, streams_sql.STREAM_BASKET_LISTS).to_pandas().groupby("week")
    )
    estimates_df = reports.approx_basket_quantiles(spark, medium_dir)
    assert [dtype for _, dtype in estimates_df.dtypes] == [
        "int",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
    actual = estimates_df.collect()
    assert len(actual) == 3 * baskets_by_week.ngroups
    for row in actual:
        week_baskets = baskets_by_week.get_group(row.week)
        assert row.n_baskets == len(week_baskets)
        for metric in ("basket_size", "basket_value"):
            values = week_baskets[metric].to_numpy()
            rank = len(week_baskets) * row.percentile / 100
            assert row[metric] in values
            assert (
                (values < row[metric]).sum() - 1
                <= rank
                <= (values <= row[metric]).sum() + 1
            )


def test_approx_auc_is_within_tolerance_for_edge_case_scores(spark, awkward_dir):
    approx = evaluation.approx_auc(spark, awkward_dir).toArrow().sort_by("week")
    exact = run_sql(awkward_dir, evaluation_sql.WEEKLY_AUC).sort_by("week")
    assert_same_rows(approx.drop_columns("approx_auc"), exact.drop_columns("auc"))
    assert exact["auc"].null_count == 1
    np.testing.assert_allclose(
        approx["approx_auc"].to_numpy(), exact["auc"].to_numpy(), atol=0.001
    )
