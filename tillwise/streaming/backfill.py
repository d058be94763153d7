"""Backfill streaming tables from existing files."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.config import WEEK_ZERO
from tillwise.plans.loading import split_by_arrival_time
from tillwise.sources import files
from tillwise.sources.file_checks import schema_errors
from tillwise.sources.inputs import Inputs
from tillwise.streaming.live import StreamingTable


def process_available_files(
    streaming_table: StreamingTable, landing: Inputs | None = None
) -> DataFrame:
    """Run the table's streaming queries over all unprocessed files and return the result."""
    queries = streaming_table.start(landing)
    try:
        with schema_errors():
            for query in queries:
                query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return streaming_table.read()


def replay_history(
    streaming_table: StreamingTable, cutoffs: Sequence[str] | None = None
) -> DataFrame:
    """Backfill a new table by replaying historical data in arrival order.

    The data is split at `cutoffs`, by default after the median load date. Each split is appended
    to a landing directory in turn, and the streaming queries then run until they have caught up.
    """
    source_dfs = {
        table: streaming_table.inputs.read(table, thorough=True)
        for table in streaming_table.feeds
    }
    if cutoffs is None:
        median_expr = F.percentile_approx(F.col("loaded_at").cast("date"), 0.5)
        median_date = (
            source_dfs[streaming_table.feeds[0]].select(median_expr).first()[0]
            or WEEK_ZERO
        )
        cutoffs = [str(median_date + timedelta(days=1))]
    landing = Inputs(
        streaming_table.inputs.spark,
        streaming_table.workspace.locate(streaming_table.name, "landing"),
    )
    if files.exists(landing.spark, landing.folder):
        raise FileExistsError(f"the history was already delivered to {landing.folder}")
    for split_dfs in zip(
        *[split_by_arrival_time(df, cutoffs) for df in source_dfs.values()]
    ):
        for table, split_df in zip(source_dfs, split_dfs):
            split_df.write.mode("append").parquet(landing.path(table))
        process_available_files(streaming_table, landing)
    return streaming_table.read()
