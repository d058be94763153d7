"""The dense grid: the cross product of weeks, listed shoppers and listed products."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.columns import KEY_COLUMNS
from tillwise.functions.periods import week_index
from tillwise.operators import events
from tillwise.operators.catalogue import Catalogue
from tillwise.operators.split import build_week_calendar


@dataclass(frozen=True)
class Grid:
    """The three dimensions of the dense grid, which has about 25 cells per event."""

    weeks: Column
    shoppers: DataFrame
    catalogue: Catalogue

    @classmethod
    def of(
        cls, baskets: DataFrame, shoppers: DataFrame, catalogue: Catalogue
    ) -> "Grid":
        """Build the grid over the weeks in which `baskets` has a purchase."""
        weeks = F.lit(np.array(build_week_calendar(baskets).first().weeks, np.int32))
        return cls(weeks, shoppers.select("shopper"), catalogue)

    def cells_per_product(self) -> Column:
        return F.size(self.weeks) * self.shoppers.select(F.count("*")).scalar()

    def numbered(self, df: DataFrame) -> DataFrame:
        """Filter to grid weeks and add `index`, the week's zero-based position in the calendar."""
        return df.withColumn("index", week_index(self.weeks)).filter(
            F.col("index") >= 0
        )

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to the grid's weeks, shoppers and products, adding `index` and `category`."""
        matched_df = self.catalogue.label(self.numbered(df), "category", how="inner")
        return matched_df.join(self.shoppers, "shopper")

    def cells(self, activity: DataFrame) -> DataFrame:
        """Return every grid cell with its purchase and coupon labels."""
        pairs = self.catalogue.summarize(activity, self.shoppers, facts_by_week())
        cells = with_facts(pairs.withColumn("week", F.explode(self.weeks)))
        return events.with_labels(cells).select(
            *KEY_COLUMNS, "category", "target", "price", "coupon", "discount"
        )


def facts_by_week() -> Column:
    """Aggregate a shopper-product pair's activity into a map keyed by week, which must be unique."""
    entry = F.struct("week", F.struct(*events.FACT_COLUMNS))
    return F.map_from_entries(F.collect_list(entry)).alias("facts_by_week")


def with_facts(cells: DataFrame) -> DataFrame:
    """Add the fact columns by looking up each cell's week in its `facts_by_week` map."""
    cells_with_facts = cells.withColumn(
        "facts", F.try_element_at("facts_by_week", F.col("week"))
    )
    return cells_with_facts.select("*", "facts.*").drop("facts", "facts_by_week")
