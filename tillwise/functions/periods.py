"""Integer bucketing of ids and timestamps."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tillwise.config import WEEK_ZERO


def integer_div(value: Column, divisor: Column | int) -> Column:
    """Divide and truncate toward zero, avoiding the precision loss of a double."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide by a positive divisor, rounding toward negative infinity."""
    return integer_div(value, divisor) - (value % divisor < 0).cast("int")


def shopper_chunk_id(chunk_size: int) -> Column:
    """Return the row's chunk id, where each chunk spans `chunk_size` consecutive shopper ids."""
    return floor_div(F.col("shopper"), chunk_size)


def timestamp_to_week(timestamp: Column) -> Column:
    """Convert a timestamp to a week number relative to `WEEK_ZERO`."""
    return floor_div(F.datediff(timestamp.cast("date"), F.lit(WEEK_ZERO)), 7).cast(
        "int"
    )


def week_index(weeks: Column) -> Column:
    """Return the zero-based index of the row's week in the ascending `weeks`, or -1 if absent."""
    week = F.col("week")
    # Fast path: the offset from either end gives the index unless there is a gap in between, so
    # most rows avoid the linear search.
    from_start = F.try_subtract(week, F.get(weeks, 0))
    from_end = (
        F.size(weeks) - 1 - F.try_subtract(F.try_element_at(weeks, F.lit(-1)), week)
    )
    return (
        F.when(F.get(weeks, from_start) == week, from_start)
        .when(F.get(weeks, from_end) == week, from_end)
        .otherwise(F.array_position(weeks, week).cast("int") - 1)
    )


def prior_weeks_window(*partition_cols: str) -> WindowSpec:
    """Return a window over the partition's rows from strictly earlier weeks."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("week")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
