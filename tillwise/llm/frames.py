"""DataFrame helpers shared by the corpus operators."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import layout
from tillwise.sources.scratch import materialize

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of threads materializing a DataFrame, and the config value to restore.
_cleanup_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()
_original_cleanup_conf: dict[SparkSession, str] = {}


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def fingerprint(value: Column) -> Column:
    """Return a 16-byte MD5 digest to shuffle in place of the full string."""
    return F.unhex(F.md5(value))


def row_key() -> Column:
    """Return a non-null join key that distinguishes duplicate texts with different IDs."""
    return F.xxhash64("doc_id", "text")


def document_sort_key() -> Column:
    """Return a key that sorts documents by ID, with nulls last and ties broken by row key."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", row_key().alias("row_key")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, no matter how often `body` and its lambdas reference it."""
    return F.transform(F.array(value), body)[0]


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up the shuffle files used to compute it.

    Otherwise the files stay on executor disks until the next garbage collection, and accumulate
    across an operator's successive steps.
    """
    with _shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def lookup(rows: DataFrame) -> DataFrame:
    """Materialize a join input with narrow rows, and add a broadcast hint if it is small enough.

    Larger inputs use a shuffle join. Materializing still matters in that case: adaptive query
    execution only splits a skewed key if there is no aggregation between the shuffle and the join.
    """
    materialized_df = stored(rows)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= layout.BROADCAST_ROWS
        else materialized_df
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    with _cleanup_lock:
        _original_cleanup_conf.setdefault(spark, spark.conf.get(SHUFFLE_CLEANUP))
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                spark.conf.set(SHUFFLE_CLEANUP, _original_cleanup_conf.pop(spark))
