"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write output use a temporary workspace; `tillwise.plans` provides the same jobs with
a configurable output directory. Each `*_sql` module contains DuckDB reference SQL for the
corresponding query module. The tests check that their results match.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwise.queries import (
    evaluation,
    features,
    loading,
    products,
    reports,
    revenue,
    samples,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    loading,
    features,
    samples,
    products,
    evaluation,
    revenue,
    reports,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
