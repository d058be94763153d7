"""Helpers for running NumPy code inside Spark tasks."""

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle this module and the given ones by value, so executors don't need them installed."""
    for module_name in (__name__, *module_names):
        cloudpickle.register_pickle_by_value(sys.modules[module_name])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], group_size: int
) -> Iterator[pa.Table]:
    """Rebatch sorted record batches so that no group of `group_size` rows spans two tables."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        n_complete_rows = buffer.num_rows - buffer.num_rows % group_size
        if n_complete_rows:
            yield buffer.slice(0, n_complete_rows)
            buffer = buffer.slice(n_complete_rows)
