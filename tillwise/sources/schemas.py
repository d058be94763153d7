"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MOMENT = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "baskets": _build_schema(
        week=INT, shopper=LONG, product=LONG, price=LONG, loaded_at=MOMENT
    ),
    "coupons": _build_schema(
        week=INT, shopper=LONG, product=LONG, discount=INT, loaded_at=MOMENT
    ),
    "shoppers": _build_schema(shopper=LONG),
    "products": _build_schema(product=LONG, category=INT, title=StringType()),
    "coupon_index": _build_schema(week=INT, shopper=LONG, coupon=INT),
    "stored_scores": _build_schema(week=INT, shopper=LONG, product=LONG, score=DOUBLE),
    "response_model": _build_schema(
        product=LONG,
        intercept=DOUBLE,
        w_history=DOUBLE,
        w_coupon=DOUBLE,
        w_discount=DOUBLE,
        w_category=DOUBLE,
    ),
    "param_sets": _build_schema(
        param_set=LONG,
        saved_at=MOMENT,
        learning_rate=DOUBLE,
        max_depth=INT,
        min_leaf_rows=INT,
        row_fraction=DOUBLE,
        max_rounds=INT,
    ),
    "embeddings": _build_schema(vec_id=LONG, embedding=ArrayType(FloatType())),
}


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise a `SchemaError` listing all missing or mistyped columns. Extra columns are allowed."""
    actual_types = {field.name: _type_name(field.dataType) for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        expected_type = _type_name(field.dataType)
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def _type_name(data_type: DataType) -> str:
    # Treat both timestamp types as equal: which one Spark infers depends on the writer and session.
    return (
        MOMENT if isinstance(data_type, TimestampType) else data_type
    ).simpleString()
