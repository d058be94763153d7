"""Check that streaming tables produce the same result regardless of batching and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.checks import assert_same_rows, run_sql
from tests.tables import make_edge_case_tables, with_on_time_arrival, write_file
from tillwise.queries import streams_sql
from tillwise.sources.inputs import Inputs
from tillwise.sources.stored import VersionedOutput
from tillwise.streaming import offers, purchases
from tillwise.streaming.backfill import process_available_files

TABLES = {
    purchases.LivePurchases: streams_sql.STREAM_PURCHASE_INGEST,
    purchases.LivePrices: streams_sql.STREAM_ORIGINAL_PRICE,
    purchases.LiveBaskets: streams_sql.STREAM_BASKET_LISTS,
    purchases.LiveProductHistory: streams_sql.STREAM_PRODUCT_HISTORY,
    purchases.LiveCategoryWindows: streams_sql.STREAM_CATEGORY_WINDOWS,
    offers.LiveRedemptions: streams_sql.STREAM_BASKET_COUPON_MATCH,
    offers.LiveOfferScores: streams_sql.STREAM_OFFER_SCORING,
}

# Weeks spread across the history, including both sides of the week 0 boundary.
LATE_WEEKS = {-1, 0, 7, 40, 87, None}


def write_feed_files(data_dir, feeds, late: bool) -> None:
    """Write either the late or the on-time rows of each feed.

    Every other row in `LATE_WEEKS` is late, and goes to a file with a backdated mtime.
    """
    for table in feeds:
        indexed_rows = enumerate(make_edge_case_tables()[table])
        rows = [
            row
            for n, row in indexed_rows
            if late == (n % 2 == 0 and row[0] in LATE_WEEKS)
        ]
        path = data_dir / f"{table}.parquet" / f"late-{late}.parquet"
        write_file(path, table, rows)
        if late:
            mtime = path.stat().st_mtime - 90 * 24 * 3600
            os.utime(path, (mtime, mtime))


@pytest.mark.parametrize("kind", TABLES, ids=lambda kind: kind.name)
def test_late_rows_and_replayed_batch_are_applied_exactly_once(
    spark, awkward, workspace, tmp_path, monkeypatch, side_by_side, kind
):
    original_commit = VersionedOutput._commit
    failing_tables = set()

    def commit_with_injected_failure(output, **metadata):
        original_commit(output, **metadata)
        if Path(output.path).parent.name in failing_tables:
            raise OSError("made-up failure before the stream could note its progress")

    def run_with_failure_and_restart(kind):
        landing_dir = tmp_path / kind.name
        landing_inputs = Inputs(spark, str(landing_dir))
        write_feed_files(landing_dir, kind.feeds, late=False)
        assert not process_available_files(
            kind(awkward, workspace), landing_inputs
        ).isEmpty()

        write_feed_files(landing_dir, kind.feeds, late=True)
        failing_tables.add(kind.name)
        with pytest.raises(StreamingQueryException):
            process_available_files(kind(awkward, workspace), landing_inputs)
        failing_tables.remove(kind.name)
        return process_available_files(kind(awkward, workspace), landing_inputs)

    monkeypatch.setattr(VersionedOutput, "_commit", commit_with_injected_failure)
    assert_same_rows(
        side_by_side(run_with_failure_and_restart),
        run_sql(awkward.folder, TABLES[kind]),
    )


@pytest.mark.parametrize("kind", TABLES, ids=lambda kind: kind.name)
def test_small_batch_has_low_write_amplification(
    spark, awkward, workspace, tmp_path, side_by_side, kind
):
    def measure_write_amplification(kind):
        def count_rows_on_disk():
            part_files = Path(workspace.locate(kind.name)).rglob("part-*.parquet")
            return sum(pq.read_metadata(path).num_rows for path in part_files)

        landing_dir = tmp_path / kind.name
        write_feed_files(landing_dir, kind.feeds, late=False)
        streaming_table = kind(awkward, workspace)
        process_available_files(streaming_table, Inputs(spark, str(landing_dir)))
        count_before = count_rows_on_disk()
        feed = kind.feeds[0]
        write_file(
            landing_dir / f"{feed}.parquet" / "one.parquet",
            feed,
            with_on_time_arrival((40, 500, 2, 20)),
        )
        process_available_files(streaming_table, Inputs(spark, str(landing_dir)))
        return count_rows_on_disk() - count_before

    # The basket and window tables also store the purchase. The price table has one row per product.
    expected = {"live_baskets": 2, "live_category_windows": 6, "live_prices": 12}
    assert side_by_side(measure_write_amplification) == expected.get(kind.name, 1)


def test_rows_with_null_keys_are_quarantined_once(spark, awkward, workspace):
    streaming_table = purchases.LivePurchases(awkward, workspace)
    process_available_files(streaming_table)
    process_available_files(streaming_table)
    rejected_df = spark.read.parquet(streaming_table.quarantine)
    assert rejected_df.count() == 8
    assert rejected_df.filter("reason = 'null_product'").count() == 2
