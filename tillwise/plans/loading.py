"""Ingest cleaned purchases and offers, and update stored tables incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.columns import KEY_COLUMNS
from tillwise.operators import events
from tillwise.operators.history import frequency_features
from tillwise.sources.inputs import Inputs
from tillwise.sources.merged import MergedTable
from tillwise.sources.stored import Workspace


def ingest_purchases(inputs: Inputs, workspace: Workspace) -> DataFrame:
    """Write deduplicated rows to `purchases` and rows with null keys to `rejected_purchases`."""
    return _ingest_events(
        inputs.read("baskets", thorough=True), "price", workspace, "purchases"
    )


def ingest_offers(inputs: Inputs, workspace: Workspace) -> DataFrame:
    """Write deduplicated rows to `offers` and rows with null keys to `rejected_offers`."""
    return _ingest_events(
        inputs.read("coupons", thorough=True), "discount", workspace, "offers"
    )


def _ingest_events(
    raw_df: DataFrame, value_column: str, workspace: Workspace, table_name: str
) -> DataFrame:
    workspace.table(f"rejected_{table_name}").write(events.rejected(raw_df))
    return workspace.table(table_name).write(
        events.deduplicate_events(raw_df, value_column)
    )


def split_by_arrival_time(df: DataFrame, cutoffs: Sequence[str]) -> list[DataFrame]:
    """Split rows into batches by `loaded_at`, using ascending cutoffs as exclusive upper bounds.

    The final batch holds the rows loaded at or after the last cutoff.
    """
    batches = []
    for cutoff in cutoffs:
        is_before_cutoff = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
        batches.append(df.filter(is_before_cutoff))
        df = df.filter(~is_before_cutoff)
    return [*batches, df]


class CurrentPrices:
    """The latest known price of each purchase, upserted from successive batches of baskets.

    A correction may lower a price, but a null never overwrites one. Merges are idempotent and
    order-independent.
    """

    def __init__(self, workspace: Workspace):
        self.table = workspace.weekly_table("current_prices")

    def merge(self, baskets: DataFrame, batch_id: int) -> None:
        updates = events.drop_null_keys(baskets).select(
            *KEY_COLUMNS,
            "price",
            F.when(F.col("price").isNotNull(), F.col("loaded_at")).alias("priced_at"),
            F.lit(batch_id).alias("first_delivery"),
            F.lit(batch_id).alias("last_delivery"),
        )
        merge_exprs = [
            F.max(F.struct("priced_at", "price"))["price"].alias("price"),
            F.max("priced_at").alias("priced_at"),
            F.min("first_delivery").alias("first_delivery"),
            F.max("last_delivery").alias("last_delivery"),
        ]
        self.table.upsert(updates, KEY_COLUMNS, merge_exprs)

    def read(self) -> DataFrame:
        return self.table.read().drop("priced_at")


class PairHistory:
    """Purchase counts per shopper and product, updated incrementally one week at a time.

    The table stores each pair's purchase weeks. A merge writes only the pairs from that week.
    """

    key = ("shopper", "product")

    def __init__(self, workspace: Workspace):
        self.table = MergedTable.at(workspace, "pair_weeks")

    def build(self, baskets: DataFrame, split_week: int) -> None:
        """Rebuild the table from all weeks before `split_week`."""
        pairs = events.aggregate_purchase_weeks(
            baskets.filter(F.col("week") < split_week)
        )
        state = {"built_at": split_week, "split_week": split_week}
        self.table.replace(pairs, self.key, events.MERGE_WEEKS_EXPRS, **state)

    def merge_week(self, baskets: DataFrame, week: int) -> None:
        """Upsert the next week or late-arriving purchases for an earlier one, ignoring duplicates."""
        state = self.table.record()
        if week > state["split_week"]:
            raise ValueError(
                f"week {state['split_week']} has to be merged before week {week}"
            )
        pairs = events.aggregate_purchase_weeks(baskets.filter(F.col("week") == week))
        state = {
            "built_at": state["built_at"],
            "split_week": max(state["split_week"], week + 1),
        }
        self.table.upsert(pairs, self.key, events.MERGE_WEEKS_EXPRS, **state)

    def read(self) -> DataFrame:
        """Return the history with each pair's change `status` relative to the last full build."""
        state = self.table.record()
        purchase_count = F.size("weeks").cast("long")
        last_week = F.array_max("weeks")
        status = (
            F.when(F.array_min("weeks") >= state["built_at"], "inserted")
            .when(last_week < state["built_at"], "kept")
            .otherwise("updated")
        )
        features = frequency_features("product", purchase_count, state["split_week"])
        derived_columns = {
            "purchases": purchase_count,
            "last_week": last_week,
            **features,
            "status": status,
        }
        return self.table.read().withColumns(derived_columns).drop("weeks")
