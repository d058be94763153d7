"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from tests.checks import session_settings
from tillwise.operators import layout
from tillwise.queries import get_all_queries
from tillwise.sources.merged import MergedTable
from tillwise.streaming.purchases import LiveCategoryWindows

QUERIES = get_all_queries()

FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "SinglePartition",
)


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Return a function that explains a query with auto-broadcast disabled to mimic large inputs."""

    def explain(name: str) -> str:
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            QUERIES[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "rolling_product_counts",
        "coupon_candidate_revenue",
        "greedy_coupons",
    ],
)
def test_dense_rows_are_generated_after_last_shuffle(plan_of, name):
    plan = plan_of(name)
    assert not [operator for operator in FORBIDDEN_PLAN_NODES if operator in plan]
    plan_tree = plan.split("\n\n")[0]
    after_last_shuffle, _ = re.split(r"\bExchange\b", plan_tree, maxsplit=1)
    assert "Generate" in after_last_shuffle


def test_filters_and_projections_are_pushed_down(plan_of):
    plan = plan_of("shopper_product_history")
    assert "LessThan(week,86)" in plan
    assert "ReadSchema: struct<week:int,shopper:bigint,product:bigint>" in plan


def test_combining_baskets_and_coupons_uses_single_shuffle(plan_of):
    assert plan_of("combine_basket_coupon").count("hashpartitioning") == 1


@pytest.fixture
def shuffles_of(spark, monkeypatch, capsys):
    """Return a function that lists each shuffle's columns when shoppers exceed the broadcast limit."""

    def get_shuffle_columns(build_df) -> list[set[str]]:
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            with monkeypatch.context() as patch:
                patch.setattr(layout, "BROADCAST_ROWS", 2)
                build_df().explain("formatted")
        exchange_inputs = re.findall(
            r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    return get_shuffle_columns


def count_wide_shuffles(shuffles: list[set[str]]) -> int:
    return sum("ratio_product_count" in columns for columns in shuffles)


def test_category_windows_aggregate_without_shuffle_after_explode(
    awkward, workspace, monkeypatch, capsys
):
    stream = LiveCategoryWindows(awkward, workspace)

    def explain_and_write(df, key):
        df.explain()
        return MergedTable._write_segment(stream.table, df, key)

    monkeypatch.setattr(stream.table, "_write_segment", explain_and_write)
    stream.absorb(stream.changes(awkward.baskets), 0)
    after_explode, generate_node, _ = capsys.readouterr().out.partition("Generate")
    assert generate_node and "Exchange" not in after_explode
