"""Price, flag and probability expressions. Amounts are in cents and discounts are in percent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bound that keeps the log loss finite for confidently wrong predictions.
MIN_LIKELIHOOD = 1e-15


def discounted_price(discount: Column) -> Column:
    """Return `original_price` with the discount applied, without rounding."""
    return F.col("original_price") * (1 - discount / 100)


def discount_value(discount: Column) -> Column:
    """Return the amount the discount deducts from `original_price`, without rounding."""
    return F.col("original_price").cast("double") * discount / 100


def to_yes_no(condition: Column) -> Column:
    """Return 'Yes' if the condition is true, and 'No' if it is false or null."""
    return F.when(condition, "Yes").otherwise("No")


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def coalesce_empty_array(values: Column | str) -> Column:
    return F.coalesce(values, F.array())


def range_array(n: int, first: Column | int = 0) -> Column:
    """Return an array of `n` consecutive integers. Unlike `sequence`, it is empty if `n` is 0."""
    start = F.lit(first).cast("long")
    return F.slice(F.sequence(start, start + n), 1, n)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def log_loss(target: Column, probability: Column) -> Column:
    """Return the negative log-likelihood of the observed binary target."""
    likelihood = F.when(target == 1, probability).otherwise(1 - probability)
    return -F.log(F.greatest(likelihood, F.lit(MIN_LIKELIHOOD)))
