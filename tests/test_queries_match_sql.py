"""Check that every deterministic query matches its reference SQL."""

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.checks import assert_same_rows, run_sql, session_settings
from tests.tables import make_edge_case_tables, write_tables
from tillwise.operators import layout
from tillwise.queries import get_all_queries

QUERIES = get_all_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def assert_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, get_reference_sql(name))
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, side_by_side, name):
    side_by_side(partial(assert_matches_sql, spark, data_dir=awkward_dir))


@pytest.mark.parametrize("name", ["coupon_plan_cost", "score_calibration"])
def test_matches_sql_on_small_dataset(spark, small_dir, side_by_side, name):
    side_by_side(partial(assert_matches_sql, spark, data_dir=small_dir))


@pytest.mark.parametrize(
    ("name", "empty"),
    [
        ("validate_inputs", "baskets"),
        ("negative_quota", "products"),
        ("history_baseline_auc", "shoppers"),
        ("evaluate_stored_predictions", "stored_scores"),
        ("expected_revenue", "response_model"),
        ("publish_coupon_plan", "response_model"),
        ("stream_basket_lists", "baskets"),
    ],
)
def test_matches_sql_with_one_empty_table(spark, tmp_path, side_by_side, name, empty):
    def check(name, empty):
        data_dir = write_tables(
            tmp_path / name, **{**make_edge_case_tables(), empty: []}
        )
        assert_matches_sql(spark, name, data_dir)

    side_by_side(check)


@pytest.mark.parametrize("name", ["greedy_coupons", "point_in_time_features"])
def test_matches_sql_without_broadcast_joins(
    spark, awkward_dir, monkeypatch, side_by_side, name
):
    monkeypatch.setattr(layout, "BROADCAST_ROWS", 2)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        side_by_side(partial(assert_matches_sql, spark, data_dir=awkward_dir))
