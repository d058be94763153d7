"""Sparse representation of a shopper's grid: one row with an array of the cells that have events.

Cell ids are ordered by week, then by product position. Deduplicated activity has at most one event
per cell, so a timeline's size is bounded by the calendar and the catalogue, regardless of how many
raw rows the shopper has.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.columns import KEY_COLUMNS
from tillwise.functions.periods import week_index, integer_div
from tillwise.functions.values import range_array, coalesce_empty_array
from tillwise.operators.catalogue import Catalogue
from tillwise.operators.layout import repartition_by_shopper, join_copartitioned


@dataclass(frozen=True)
class Timelines:
    """Sparse grids. `rows` has one row per `key`, with sorted `weeks` and an `events` array.

    Each event is a struct of its `cell` id, its zero-based week `index`, its product's `position`
    and `category_position`, and the columns named in `facts`.
    """

    rows: DataFrame
    catalogue: Catalogue
    key: Sequence[str]
    facts: Sequence[str]

    @classmethod
    def of(
        cls,
        activity: DataFrame,
        roster: DataFrame,
        catalogue: Catalogue,
        key_cols: Sequence[str] = ("shopper",),
    ) -> "Timelines":
        """Collect the activity that falls within each roster row's grid of `weeks` by products."""
        fact_cols = [name for name in activity.columns if name not in KEY_COLUMNS]
        event_struct = F.struct(
            "cell", "index", "position", "category_position", *fact_cols
        )
        events_by_key = (
            repartition_by_shopper(catalogue.place(activity, "product"))
            .join(roster.select(*key_cols, "weeks"), "shopper")
            .withColumn("index", week_index(F.col("weeks")))
            .withColumn(
                "cell", F.col("index").cast("long") * catalogue.size + F.col("position")
            )
            .groupBy(*key_cols)
            .agg(
                F.collect_list(F.when(F.col("index") >= 0, event_struct)).alias(
                    "events"
                )
            )
        )
        joined_df = join_copartitioned(
            repartition_by_shopper(roster), events_by_key, key_cols
        )
        return cls(
            joined_df.withColumn("events", coalesce_empty_array("events")),
            catalogue,
            key_cols,
            fact_cols,
        )

    @property
    def n_cells(self) -> Column:
        return F.size("weeks").cast("long") * self.catalogue.size

    def with_rows(self, df: DataFrame) -> "Timelines":
        return replace(self, rows=df)

    def cells(
        self, events: Column, extra_cell_ids: Column, in_order: bool = False
    ) -> DataFrame:
        """Explode timelines into one row per event, plus one with null facts per additional cell.

        Each row has its `week` and `index`, along with its timeline and product columns.
        If `in_order` is set, each timeline's rows are sorted by cell id.
        """
        # Event cells come first in the union, so arrays_zip pads the rest with null events.
        cell_ids = F.array_union(events["cell"], extra_cell_ids)
        cell_structs = F.arrays_zip(cell_ids.alias("cell"), events.alias("event"))
        if in_order:
            cell_structs = F.sort_array(cell_structs)
        cell_id = F.col("cell")
        n_products = max(self.catalogue.size, 1)
        cell_cols = {
            "index": integer_div(cell_id, n_products).cast("int"),
            "position": cell_id % n_products,
            **{name: F.col("event")[name] for name in self.facts},
        }
        # Whole-stage codegen passes the timeline arrays by reference, without a copy per cell.
        cells = self.rows.withColumn("picks", cell_structs).select(
            "*", F.inline_outer("picks")
        )
        cells = cells.withColumns(cell_cols)
        if self.catalogue.is_small:
            cells = self.catalogue.place(cells, "position")
        else:
            # A shuffle would copy the arrays per cell, so drop them and join them back afterwards.
            narrow_cells = self.catalogue.place(
                cells.select(*self.key, *cell_cols), "position"
            )
            cells = join_copartitioned(narrow_cells, self.rows, self.key)
        return cells.withColumn("week", F.get("weeks", F.col("index")))

    def last_week_cells(self) -> DataFrame:
        """Return `cells` for all products in the last week of each timeline."""
        n_products = self.catalogue.size
        first_cell_id = self.n_cells - n_products
        last_week_events = F.filter("events", lambda event: event.cell >= first_cell_id)
        return self.cells(last_week_events, range_array(n_products, first_cell_id))
