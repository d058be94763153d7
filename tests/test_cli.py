"""End-to-end tests that run the jobs through the CLI."""

import json

import pytest

from tests.checks import assert_same_rows, run_sql
from tillwise.cli import main
from tillwise.plans import loading
from tillwise.queries import loading_sql


@pytest.fixture
def job(awkward, workspace, capsys):
    def run_cli(*args: str) -> str:
        main([*args, "--input", awkward.folder, "--output", workspace.folder])
        return capsys.readouterr().out

    return run_cli


def collect_distinct_weeks(table) -> list[int]:
    return sorted(row.week for row in table.read().select("week").distinct().collect())


def test_ingestion_jobs_write_output_tables(job, awkward, workspace):
    job("load")
    job("merge-delivery", "--number", "1")
    job("follow", "live_purchases")
    job("query", "load_baskets")
    expected = run_sql(awkward.folder, loading_sql.LOAD_BASKETS)
    assert_same_rows(workspace.table("purchases").read(), expected)
    assert_same_rows(workspace.table("results", "load_baskets").read(), expected)
    assert loading.CurrentPrices(workspace).read().count() == expected.num_rows


def test_roll_history_builds_missing_history_table(job, workspace):
    job("roll-history", "--week", "86")
    assert (
        loading.PairHistory(workspace).read().agg({"last_week": "max"}).first()[0] == 86
    )


def test_evaluation_report_lists_auc_and_hyperparameters(job):
    report = job("evaluate")
    expected_fields = [
        "auc",
        "learning_rate",
        "max_depth",
        "min_leaf_rows",
        "row_fraction",
        "max_rounds",
    ]
    assert all(field in report for field in expected_fields)
