from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.tables import (
    make_week_timestamp,
    with_on_time_arrival,
    write_file,
    write_tables,
)
from tillwise.queries import loading
from tillwise.sources import merged
from tillwise.sources.clustered import BucketSpec
from tillwise.sources.inputs import Inputs
from tillwise.sources.merged import MergedTable
from tillwise.sources.schemas import SchemaError
from tillwise.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    get_checkpoint_root,
    materialize,
)
from tillwise.sources.stored import Workspace
from tillwise.streaming.backfill import process_available_files
from tillwise.streaming.purchases import LiveProductHistory


def collect_sorted_rows(table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    columns = {
        "week": ["1"],
        "shopper": [1],
        "product": [1],
        "price": [1],
        "extra": [1],
    }
    pq.write_table(pa.table(columns), tmp_path / "baskets.parquet")
    inputs = Inputs(spark, str(tmp_path))
    for read in (inputs.read, inputs.stream):
        with pytest.raises(
            SchemaError, match="week is string, not int; loaded_at is missing"
        ):
            read("baskets")


def write_malformed_file(data_dir: Path, table: str, **overrides) -> None:
    """Add a malformed Parquet file to a table. Columns overridden with None are omitted."""
    week = pa.array([1], pa.int32())
    discount = pa.array([5], pa.int32())
    columns = {
        "week": week,
        "shopper": [2],
        "product": [1],
        "price": [5],
        "discount": discount,
    }
    columns |= {"loaded_at": [make_week_timestamp(1)], **overrides}
    rows = pa.table(
        {name: values for name, values in columns.items() if values is not None}
    )
    pq.write_table(rows, data_dir / f"{table}.parquet" / "part-1.parquet")


@pytest.mark.parametrize(
    ("query", "table", "changes", "complaint"),
    [
        (
            loading.load_baskets,
            "baskets",
            {"price": None},
            "price is missing in .*part-1",
        ),
        (
            loading.load_baskets,
            "baskets",
            {"price": ["5"]},
            "part-1.* mistypes .*price",
        ),
        (
            loading.load_coupons,
            "coupons",
            {"discount": None},
            "discount is missing in .*part-1",
        ),
        (
            loading.load_coupons,
            "coupons",
            {"discount": [5]},
            "part-1.* mistypes .*discount",
        ),
        (
            loading.validate_inputs,
            "coupons",
            {"loaded_at": None},
            "loaded_at is missing",
        ),
        (
            loading.validate_inputs,
            "baskets",
            {"loaded_at": ["now"]},
            "mistypes .*loaded_at",
        ),
        (loading.history_weekly_upsert, "baskets", {"week": None}, "week is missing"),
        (
            loading.history_weekly_upsert,
            "baskets",
            {"shopper": [2.0]},
            "mistypes .*shopper",
        ),
    ],
)
def test_schema_error_reports_malformed_second_file(
    spark, tmp_path, query, table, changes, complaint
):
    valid_rows = with_on_time_arrival((1, 1, 1, None))
    data_dir = write_tables(tmp_path, baskets=valid_rows, coupons=valid_rows)
    write_malformed_file(tmp_path, table, **changes)
    with pytest.raises(SchemaError, match=complaint):
        query(spark, data_dir)


@pytest.mark.parametrize("price", [None, ["5"]])
def test_stream_rejects_malformed_file_added_after_opening(
    spark, tmp_path, workspace, price
):
    inputs = Inputs(
        spark, write_tables(tmp_path, baskets=with_on_time_arrival((1, 1, 1, None)))
    )
    streaming_table = LiveProductHistory(inputs, workspace)
    process_available_files(streaming_table)
    stream_df = inputs.stream("baskets")
    write_malformed_file(tmp_path, "baskets", price=price)
    with pytest.raises(SchemaError, match="part-1"):
        process_available_files(
            streaming_table, SimpleNamespace(stream=lambda _: stream_df)
        )
    assert streaming_table.read().count() == 1


def test_fingerprint_changes_when_a_file_arrives(spark, tmp_path):
    inputs = Inputs(spark, write_tables(tmp_path))
    before = inputs.fingerprint("baskets")
    assert inputs.fingerprint("baskets") == before
    write_file(
        tmp_path / "baskets.parquet" / "more.parquet",
        "baskets",
        with_on_time_arrival((1, 1, 1, 1)),
    )
    assert inputs.fingerprint("baskets") != before


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(
        get_checkpoint_root(spark).removeprefix("file:") in f for f in df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=Mock()
    )
    session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_DIR_KEY: "hdfs:/shared"}
    )
    assert get_checkpoint_root(session) == "hdfs:/shared"
    context.setCheckpointDir.assert_called_once_with("hdfs:/shared")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_write_preserves_previous_version(spark, workspace):
    table = workspace.table("numbers")
    assert not table.exists()
    table.write(spark.range(2), basis="old")

    def write_then_fail(path):
        spark.range(5).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.publish(write_then_fail, basis="new")
    assert collect_sorted_rows(table) == [(0,), (1,)]
    assert table.is_built_from("old") and not table.is_built_from("new")


def test_read_returns_latest_version(workspace):
    document = workspace.document("counter")
    for number in range(10):
        document.write(number)
        assert document.read() == number


def test_table_is_rebuilt_only_when_dependencies_change(spark, workspace):
    table = workspace.table("numbers")
    assert table.ensure(lambda: spark.range(1), {"size": 1}).count() == 1
    assert table.ensure(pytest.fail, {"size": 1}).count() == 1
    assert table.ensure(lambda: spark.range(2), {"size": 2}).count() == 2


def test_upsert_rewrites_only_affected_shards(spark, workspace):
    table = workspace.weekly_table("totals")
    aggs = [F.sum("n").alias("n")]
    table.upsert(
        spark.createDataFrame([(-1, 1), (1, 1), (50, 1)], ["week", "n"]), ["week"], aggs
    )
    files_before = set(table.read().inputFiles())
    table.upsert(
        spark.createDataFrame([(50, 2), (51, 4)], ["week", "n"]), ["week"], aggs
    )
    assert collect_sorted_rows(table) == [(-1, 1), (1, 1), (50, 3), (51, 4)]
    assert len(files_before & set(table.read().inputFiles())) == 2
    assert all(Path(uri.removeprefix("file://")).exists() for uri in files_before)


def test_put_overwrites_matching_keys_and_preserves_other_rows(spark, workspace):
    table = workspace.weekly_table("notes")
    schema = "week int, note string"
    table.put(spark.createDataFrame([(1, "a"), (2, "b"), (40, "c")], schema), ["week"])
    table.put(spark.createDataFrame([(2, None), (3, "d")], schema), ["week"])
    assert collect_sorted_rows(table) == [(1, "a"), (2, None), (3, "d"), (40, "c")]


def test_compaction_merges_small_segments_and_skips_large_ones(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(merged, "FAN_IN", 3)
    table = MergedTable.at(workspace, "totals")
    aggs = {"n": "sum(n)"}
    table.upsert(
        spark.range(50_000).selectExpr("id AS week", "1L AS n"), ["week"], aggs
    )
    (large_segment,) = table.record()["segments"]
    for batch in range(5):
        table.upsert(
            spark.range(batch + 1).selectExpr("id AS week", "10L AS n"), ["week"], aggs
        )
        assert (
            large_segment in table.record()["segments"]
            and len(table.record()["segments"]) <= 3
        )
    keys_df = spark.createDataFrame([(0,), (0,), (4,), (5,)], "week long")
    assert sorted(map(tuple, table.matching(keys_df).collect())) == [
        (0, 51),
        (4, 11),
        (5, 1),
    ]
    assert table.read().count() == 50_000


def test_bucketed_read_avoids_shuffle_and_leaves_no_catalog_table(
    spark, tmp_path, capsys
):
    table = Workspace(spark, str(tmp_path / "it's an odd name")).table("numbers")
    table.write(
        spark.range(100).selectExpr("id % 10 AS shopper"), BucketSpec("shopper", 3)
    )
    counts = table.read(bucketed=True).groupBy("shopper").count()
    counts.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert dict(counts.collect()) == dict.fromkeys(range(10), 10)
    assert spark.sql("SHOW TABLES LIKE 'tillwise*'").isEmpty()
