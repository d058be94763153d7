"""Validate the schema of every file in a table, on the executors.

Spark fills a column missing from a file with the column's default value. Each type's default here
is a sentinel that does not occur in real data, so filtering for sentinels finds those files. For a
valid file, the Parquet footer statistics rule out the sentinels and no rows are read. A type
mismatch fails the read on its own, unless the column widens losslessly to the declared type.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from tillwise.sources.schemas import SCHEMAS, SchemaError

MISSING_COLUMN_SENTINELS = {
    "int": "-2147483641",
    "bigint": "-9223372036854775801L",
    "double": "-1.7976931348623E308D",
    "string": "'(no such column)'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-01 00:00:00.000007'",
    "array<float>": "ARRAY(-3.40282E38F)",
}

# Patterns for the task failure messages caused by a missing column and by a type mismatch.
MISSING_COLUMN_PATTERN = re.compile(
    r"\[USER_RAISED_EXCEPTION\] (\w+: [\w; ]+ is missing in \S+)"
)
TYPE_MISMATCH_PATTERN = re.compile(
    r"reading file (\S+?)\.? Data type mismatches when reading (.+?)\. SQLSTATE"
)


def validate_file_schemas(
    spark: SparkSession, table: str, path: str, thorough: bool
) -> None:
    """Raise a `SchemaError` naming a file that does not match the table's schema, if any.

    Unless `thorough`, check only numeric and string columns, which footer statistics can verify.
    """
    fields = [
        field
        for field in SCHEMAS[table]
        if thorough or isinstance(field.dataType, NumericType | StringType)
    ]
    df = spark.read.schema(_with_sentinel_defaults(fields)).parquet(path)
    with schema_errors():
        (error_message,) = (
            df.filter(_has_sentinel(fields))
            .agg(F.min(_missing_columns_message(table, fields)))
            .first()
        )
    if error_message:
        raise SchemaError(error_message)


def read_validated_stream(reader: DataStreamReader, table: str, path: str) -> DataFrame:
    """Read the table's files as a stream that fails on the first row of an invalid file."""
    fields = SCHEMAS[table].fields
    df = reader.schema(_with_sentinel_defaults(fields)).parquet(path)
    schema_assertion = F.assert_true(
        ~_has_sentinel(fields).eqNullSafe(True), _missing_columns_message(table, fields)
    )
    return df.filter(schema_assertion.isNull())


@contextmanager
def schema_errors() -> Iterator[None]:
    """Re-raise job or stream failures caused by a file schema mismatch as `SchemaError`."""
    try:
        yield
    except Exception as error:
        if missing_column_match := MISSING_COLUMN_PATTERN.search(str(error)):
            raise SchemaError(missing_column_match[1]) from error
        if type_error_match := TYPE_MISMATCH_PATTERN.search(str(error)):
            raise SchemaError(
                f"{type_error_match[1]} mistypes {type_error_match[2]}"
            ) from error
        raise


def _get_sentinel(field: StructField) -> str:
    return MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]


def _with_sentinel_defaults(fields: Sequence[StructField]) -> StructType:
    return StructType(
        [
            StructField(
                f.name, f.dataType, metadata={"EXISTS_DEFAULT": _get_sentinel(f)}
            )
            for f in fields
        ]
    )


def _has_sentinel(fields: Sequence[StructField]) -> Column:
    return F.expr(
        " OR ".join(f"{field.name} = {_get_sentinel(field)}" for field in fields)
    )


def _missing_columns_message(table: str, fields: Sequence[StructField]) -> Column:
    field_errors = [
        F.when(_has_sentinel([field]), f"{field.name} is missing") for field in fields
    ]
    return F.format_string(
        f"{table}: %s in %s", F.concat_ws("; ", *field_errors), "_metadata.file_path"
    )
