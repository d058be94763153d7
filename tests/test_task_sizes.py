"""Check that task count, rather than task size, scales with the input. Uses synthetic data."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.operators import events
from tillwise.operators.layout import repartition_by_shopper, shopper_bucket_spec
from tillwise.queries import get_all_queries
from tillwise.session import (
    INPUT_BYTES_PER_PARTITION,
    PARTITION_SIZE_DEFAULTS,
    scale_shuffle_partitions,
)
from tillwise.sources.inputs import Inputs
from tillwise.sources.schemas import SCHEMAS

GROUPING_QUERIES = [
    "category_coupon_spillover",
    "history_baseline_auc",
    "point_in_time_features",
    "coupon_category_counts",
    "feature_tables",
    "approx_basket_quantiles",
    "stream_basket_coupon_match",
    "shopper_product_history",
    "shopper_variety",
]

WIDENED_QUERIES = [
    "shopper_product_history",
    "shopper_variety",
    "approx_basket_quantiles",
    "coupon_category_counts",
    "point_in_time_features",
    "history_baseline_auc",
    "feature_tables",
    "stream_basket_coupon_match",
]


def test_large_file_is_split_into_partitions_even_on_one_core(spark, tmp_path):
    schema = to_arrow_schema(SCHEMAS["baskets"])
    values = pa.array(np.arange(1_500_000))
    table = pa.table([values.cast(field.type) for field in schema], schema=schema)
    write_options = {
        "compression": "none",
        "use_dictionary": False,
        "row_group_size": 100_000,
    }
    pq.write_table(table, tmp_path / "baskets.parquet", **write_options)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    baskets = Inputs(session, str(tmp_path)).baskets
    partition_counts = (
        baskets.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    sizes = [row["count"] for row in partition_counts.collect()]
    assert sum(sizes) == table.num_rows and max(sizes) < table.num_rows / 2


def test_aggregation_partitions_scale_with_input_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")

    def count_partitions(n_rows: int) -> int:
        schema = to_arrow_schema(SCHEMAS["baskets"])
        values = pa.array(np.arange(n_rows))
        table = pa.table([values.cast(field.type) for field in schema], schema=schema)
        (data_dir := tmp_path / str(n_rows)).mkdir()
        pq.write_table(
            table,
            data_dir / "baskets.parquet",
            compression="none",
            use_dictionary=False,
        )
        return events.purchases(
            Inputs(session, str(data_dir)).baskets
        ).rdd.getNumPartitions()

    assert count_partitions(1000) == 1
    assert count_partitions(400_000) > 1


def test_explicit_partition_size_settings_are_preserved(spark, awkward_dir):
    session = spark.newSession()
    for key in PARTITION_SIZE_DEFAULTS:
        session.conf.set(key, "200m")
    Inputs(session, awkward_dir).read("baskets")
    assert {session.conf.get(key) for key in PARTITION_SIZE_DEFAULTS} == {"200m"}


@pytest.mark.parametrize("query", GROUPING_QUERIES)
def test_query_applies_partition_size_defaults_to_new_session(
    spark, awkward_dir, query
):
    session = spark.newSession()
    get_all_queries()[query](session, awkward_dir)
    assert {
        key: session.conf.get(key) for key in PARTITION_SIZE_DEFAULTS
    } == PARTITION_SIZE_DEFAULTS


def test_shopper_partitions_scale_with_input_size(spark):
    session = spark.newSession()
    scale_shuffle_partitions(session, 20 * INPUT_BYTES_PER_PARTITION)
    scale_shuffle_partitions(session, INPUT_BYTES_PER_PARTITION)
    df = session.range(100).toDF("shopper")
    assert (
        repartition_by_shopper(df).rdd.getNumPartitions()
        == shopper_bucket_spec(df).count
        == 20
    )


@pytest.mark.parametrize("query", WIDENED_QUERIES)
def test_all_shuffles_scale_with_input_size(
    spark, awkward_dir, monkeypatch, capsys, query
):
    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    monkeypatch.setattr("tillwise.session.INPUT_BYTES_PER_PARTITION", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    get_all_queries()[query](session, awkward_dir).explain()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), ", capsys.readouterr().out
    )
    assert partition_counts and min(map(int, partition_counts)) > 1
