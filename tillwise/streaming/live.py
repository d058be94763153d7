"""Base class and helpers for streaming tables.

Rows can arrive arbitrarily late and must not be dropped, so a watermark could never evict state.
State is therefore kept in the output table itself, and each micro-batch writes only the keys it
changes. The batch ID is committed atomically with the data, so writes are idempotent when Spark
replays a batch after a failure.
"""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwise.sources.inputs import Inputs
from tillwise.sources.merged import MergedTable
from tillwise.sources.stored import VersionedOutput, Workspace


class StreamingTable(ABC):
    """A table updated incrementally from streams of the input tables listed in `feeds`."""

    name: ClassVar[str]
    feeds: ClassVar[tuple[str, ...]] = ("baskets",)
    output_mode: ClassVar[str] = "append"

    def __init__(self, inputs: Inputs, workspace: Workspace):
        self.inputs = inputs
        self.workspace = workspace

    def part(self, name: str) -> MergedTable:
        """Return the backing table with the given name."""
        return MergedTable.at(self.workspace, self.name, name)

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `absorb`."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into each backing table that has not yet committed it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def start(
        self, landing: Inputs | None = None, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the streaming queries, resuming from their checkpoints.

        `every` is the trigger interval. If omitted, the queries process the available data and
        stop. New files are read from `landing`, which defaults to the input directory.
        """
        streams = [(landing or self.inputs).stream(table) for table in self.feeds]
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return [
            writer.option(
                "checkpointLocation", self.workspace.locate(self.name, "progress", sink)
            )
            .trigger(**trigger)
            .start()
            for sink, writer in self.writers(*streams).items()
        ]

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        writer = self.changes(*streams).writeStream.outputMode(self.output_mode)
        return {"table": writer.foreachBatch(self.absorb)}


def is_batch_pending(table: VersionedOutput, batch_id: int) -> bool:
    """Return whether the micro-batch has not yet been committed to the table."""
    return not table.exists() or table.record()["batch_id"] < batch_id
