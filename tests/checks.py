"""Test helpers for comparing Spark results against DuckDB."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.schemas import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in expected.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        _assert_same_values(name, actual[name], expected[name])


def assert_unique_subset(
    sample: pa.Table, population: pa.Table, key_cols: Sequence[str]
) -> None:
    """Assert that each sampled row matches a population row and that there are no duplicates."""
    assert_same_rows(
        sample,
        population.join(sample.select(key_cols), list(key_cols), join_type="left semi"),
    )


def assert_balanced(
    sample: pa.Table, population: pa.Table, group_cols: Sequence[str] = ()
) -> None:
    """Assert that the sample has all non-negative rows and an equal number of negatives.

    Negatives are capped at the number available and stratified proportionally by shopper.
    """
    strata = (
        _count_classes_by_shopper(population, group_cols)
        .join(_count_classes_by_shopper(sample, group_cols), rsuffix="_drawn")
        .fillna(0)
    )
    assert (strata["kept"] == strata["kept_drawn"]).all()
    for _, group in (
        strata.groupby(list(group_cols)) if group_cols else [(None, strata)]
    ):
        n_available = group["negatives"].sum()
        n_expected = min(group["kept"].sum(), n_available)
        assert group["negatives_drawn"].sum() == n_expected
        quotas = group["negatives"] * n_expected / max(n_available, 1)
        assert ((group["negatives_drawn"] - quotas).abs() < 1).all()


def is_negative(df: pd.DataFrame) -> pd.Series:
    return (df["target"] == 0) & (df["coupon"] == "No")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _count_classes_by_shopper(
    table: pa.Table, group_cols: Sequence[str]
) -> pd.DataFrame:
    df = table.select([*group_cols, "shopper", "target", "coupon"]).to_pandas()
    labeled_df = df.assign(negatives=is_negative(df), kept=~is_negative(df))
    return labeled_df.groupby([*group_cols, "shopper"])[["kept", "negatives"]].sum()


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    if pa.types.is_list(expected.type):
        _assert_same_values(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, name
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    values = [column.drop_null().to_numpy() for column in (actual, expected)]
    if pa.types.is_floating(expected.type):
        np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-9, err_msg=name)
    else:
        np.testing.assert_array_equal(*values, err_msg=name)
