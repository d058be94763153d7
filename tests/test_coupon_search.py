"""Compare the coupon search, which reuses work across candidates, with brute-force scoring."""

from functools import partial
from itertools import product as every_pair
from math import exp

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.checks import assert_same_rows, run_sql, session_settings
from tests.tables import with_on_time_arrival, write_tables
from tillwise.columns import KEY_COLUMNS
from tillwise.config import DISCOUNT_PERCENTS, INITIAL_DISCOUNTS
from tillwise.coupons.search import SearchRules, build_initial_coupons
from tillwise.learning.settings import TreeSettings
from tillwise.operators.dimension import Dimension
from tillwise.operators.tasks import rebatch_by_group
from tillwise.plans import issuing
from tillwise.plans.assortment import Assortment
from tillwise.queries import revenue, revenue_sql
from tillwise.sources.inputs import Inputs


def brute_force_search(revenue_fn, products):
    """Run coordinate ascent to convergence; return the coupons, their revenue and the sweep count."""
    coupons = list(zip(products, INITIAL_DISCOUNTS))
    sweeps = 0
    while True:
        previous, sweeps = list(coupons), sweeps + 1
        for slot, current in enumerate(previous):
            revenues = {
                coupon: revenue_fn([*coupons[:slot], coupon, *coupons[slot + 1 :]])
                for coupon in every_pair(products, DISCOUNT_PERCENTS)
            }
            best_candidates = [
                c
                for c, amount in revenues.items()
                if amount >= max(revenues.values()) - 1e-6
            ]
            coupons[slot] = (
                current if current in best_candidates else best_candidates[0]
            )
        if coupons == previous:
            return coupons, revenue_fn(coupons), sweeps


def logistic_revenue(rows, coupons) -> float:
    discount_by_product = dict(sorted(coupons))
    coupon_categories = {
        row["category"] for row in rows if row["product"] in discount_by_product
    }
    total = 0
    for row in rows:
        discount = discount_by_product.get(row["product"], 0)
        z = (
            row["intercept"]
            + row["w_history"] * row["history"]
            + row["w_discount"] * discount
        )
        z += row["w_coupon"] * (discount > 0) + row["w_category"] * (
            row["category"] in coupon_categories
        )
        total += row["original_price"] * (1 - discount / 100) / (1 + exp(-z))
    return total


def test_converged_search_matches_brute_force(spark, awkward_dir):
    sql = f"""{revenue_sql.WITH_SCORED_PRODUCTS}
        SELECT *, (SELECT count(*) / 90 FROM purchases
            WHERE week < 90 AND shopper = s.shopper AND product = p.product) AS history
        FROM shoppers AS s, scored_products AS p ORDER BY product"""
    pairs = run_sql(awkward_dir, sql).to_pylist()
    # Use a small Arrow batch size so that each shopper's rows span multiple batches.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assignments = (
            revenue.greedy_coupons_converged(spark, awkward_dir)
            .orderBy("slot")
            .collect()
        )
    assert len(assignments) == 13 * 5
    for shopper in {row["shopper"] for row in pairs}:
        rows = [row for row in pairs if row["shopper"] == shopper]
        products = [row["product"] for row in rows]
        coupons, expected_revenue, sweeps = brute_force_search(
            partial(logistic_revenue, rows), products
        )
        slots = [row for row in assignments if row.shopper == shopper]
        assert [(row.product, row.discount) for row in slots] == coupons
        assert [row.expected_revenue for row in slots] == pytest.approx(
            [expected_revenue] * 5
        )
        assert {row.sweeps for row in slots} == {sweeps}


def test_tie_break_keeps_current_coupon(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        baskets=with_on_time_arrival(*[(1, 9, product, 0) for product in range(8)]),
        shoppers=[(1,)],
        products=[(product, 0, None) for product in range(8)],
        response_model=[(product, -1.0, 1.0, 1.0, 0.1, 0.0) for product in range(8)],
    )
    assignments = (
        revenue.greedy_coupons_converged(spark, input_dir).orderBy("slot").collect()
    )
    assert [(row.product, row.discount) for row in assignments] == list(
        enumerate(INITIAL_DISCOUNTS)
    )
    assert {row.sweeps for row in assignments} == {1}


@pytest.mark.parametrize(
    "rules",
    [{"discounts": (0, 15)}, {"discounts": (30, 15)}, {"start_discounts": (17,)}],
)
def test_search_config_rejects_invalid_discounts(rules):
    with pytest.raises(ValueError):
        SearchRules(**rules)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 9), max_size=8))
def test_rebatching_preserves_groups_for_any_batch_sizes(sizes):
    sizes.append(-sum(sizes) % 4)
    numbers = iter(range(sum(sizes)))
    batches = [
        pa.record_batch(
            {"n": pa.array([next(numbers) for _ in range(size)], pa.int64())}
        )
        for size in sizes
    ]
    tables = list(rebatch_by_group(batches, 4))
    assert all(table.num_rows % 4 == 0 for table in tables)
    assert [n for table in tables for n in table["n"].to_pylist()] == list(
        range(sum(sizes))
    )


CATEGORIES = [0, 0, 3, 3, 3, 40]
PRICES = [100, 250, 90, 400, 310, 70]
HABITS = [0, 1, 1, 0, 1, 0]
SPLITS = st.sampled_from(
    [
        ("price", 200.0),
        ("discount", 22.0),
        ("coupon", 0.5),
        ("coupon_in_same_category", 0.5),
    ]
    + [("c_cat_0", 0.5), ("c_cat_3", 1.5), ("c_cat_9", 0.5), ("habit", 0.5)]
)
TREES = st.recursive(
    st.floats(-2, 2),
    lambda tree: st.builds(
        lambda split, *children: (*split, *children), SPLITS, tree, tree
    ),
)


def compute_tree_revenue(trees, negative_rate, discounts) -> float:
    total = 0
    for category, price, habit, discount in zip(CATEGORIES, PRICES, HABITS, discounts):
        coupon_categories = [
            category_id
            for category_id, percent in zip(CATEGORIES, discounts)
            if percent
        ]
        row = {
            f"c_cat_{category_id}": coupon_categories.count(category_id)
            for category_id in range(25)
        }
        row.update(price=price * (1 - discount / 100), discount=discount, habit=habit)
        row.update(
            coupon=discount > 0, coupon_in_same_category=category in coupon_categories
        )
        log_odds = 0
        for node in trees:
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            log_odds += node
        odds = exp(log_odds) * (1 if discount else negative_rate)
        total += row["price"] * odds / (1 + odds)
    return total


def test_revenues_match_saved_model_and_last_slot_is_optimal(awkward, workspace):
    pipeline = issuing.CouponPipeline(Assortment.learned(awkward, workspace), workspace)
    tree_settings = TreeSettings(
        learning_rate=0.5, max_depth=6, min_leaf_rows=1, max_rounds=3
    )
    assignments_df = pipeline.coupons(tree_settings)
    model = pipeline.model(tree_settings)
    assert assignments_df.count() == 13 * 5
    assert assignments_df.filter("expected_revenue < start_revenue").isEmpty()
    assert not assignments_df.filter("expected_revenue > start_revenue").isEmpty()

    def predict_revenue(coupons_df):
        features_df = pipeline.builder.prediction_rows(coupons_df).filter(
            "original_price IS NOT NULL"
        )
        scored_df = model.score(features_df).join(features_df, KEY_COLUMNS)
        return scored_df.groupBy("shopper").agg(F.expr("sum(price * score) AS revenue"))

    priced_products = Dimension.of(
        pipeline.builder.panel.catalogue.rows.dropna().select("product"), "product"
    )
    for column, coupons_df in [
        ("start_revenue", build_initial_coupons(awkward.shoppers, priced_products)),
        ("expected_revenue", assignments_df),
    ]:
        reported_df = assignments_df.selectExpr(
            "shopper", f"{column} AS revenue"
        ).distinct()
        assert_same_rows(reported_df, predict_revenue(coupons_df))

    # Use the week column as a candidate ID so the model can score all last-slot candidates at once.
    base_rows = (
        pipeline.builder.prediction_rows()
        .filter("original_price IS NOT NULL")
        .toArrow()
        .to_pylist()
    )
    coupons = assignments_df.orderBy("slot").collect()
    candidates = list(
        every_pair({base_row["product"] for base_row in base_rows}, DISCOUNT_PERCENTS)
    )
    category_by_product = {
        base_row["product"]: base_row["category"] for base_row in base_rows
    }
    candidate_rows = []
    for base_row, (candidate_id, candidate) in every_pair(
        base_rows, enumerate(candidates)
    ):
        fixed_coupons = [
            row[2:4] for row in coupons if row.shopper == base_row["shopper"]
        ][:4]
        discount_by_product = dict(sorted([*fixed_coupons, candidate]))
        candidate_rows.append(
            apply_discounts(base_row, discount_by_product, category_by_product)
            | {"week": candidate_id}
        )
    candidates_df = assignments_df.sparkSession.createDataFrame(
        candidate_rows, pipeline.builder.prediction_rows().schema
    )
    grouped_scores = (
        model.score(candidates_df)
        .join(candidates_df, KEY_COLUMNS)
        .groupBy("shopper", "week")
    )
    revenues_df = grouped_scores.agg(F.expr("sum(price * score) AS revenue"))
    assert_same_rows(
        reported_df,
        revenues_df.groupBy("shopper").agg(F.max("revenue").alias("revenue")),
    )


def apply_discounts(
    row: dict, discounts: dict[int, int], categories: dict[int, int]
) -> dict:
    """Return a copy of the prediction row with price and coupon features updated for `discounts`."""
    discount = discounts.get(row["product"], 0)
    coupon_categories = [categories[product] for product in discounts]
    return row | {
        "discount": discount,
        "price": row["original_price"] * (1 - discount / 100),
        "coupon": "Yes" if discount else "No",
        "coupon_in_same_category": (
            "Yes" if row["category"] in coupon_categories else "No"
        ),
        **{
            f"c_cat_{category_id}": coupon_categories.count(category_id)
            for category_id in range(25)
        },
    }


def test_too_few_products_return_no_coupons_without_training(
    spark, tmp_path, workspace
):
    inputs = Inputs(
        spark, write_tables(tmp_path, shoppers=[(1,)], products=[(1, 0, None)])
    )
    pipeline = issuing.CouponPipeline(Assortment.shelved(inputs), workspace)
    assert (
        pipeline.coupons(TreeSettings(), calibrated=True)
        .select("negative_rate")
        .collect()
        == []
    )
