"""Streaming tables derived from the basket stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwise.columns import KEY_COLUMNS
from tillwise.config import PREDICTION_WEEK
from tillwise.functions.periods import timestamp_to_week
from tillwise.functions.values import coalesce_zero
from tillwise.operators import events
from tillwise.operators.catalogue import build_catalogue
from tillwise.operators.layout import repartition_by_shopper
from tillwise.sources.inputs import Inputs
from tillwise.sources.stored import Workspace
from tillwise.streaming.live import StreamingTable, is_batch_pending


class LivePurchases(StreamingTable):
    """Deduplicated purchases with their arrival delay. Rows with a null key are quarantined."""

    name = "live_purchases"

    def __init__(self, inputs: Inputs, workspace: Workspace):
        super().__init__(inputs, workspace)
        self.table = self.part("purchases")
        self.quarantine = workspace.locate(self.name, "rejected")

    def changes(self, baskets_df: DataFrame) -> DataFrame:
        return events.drop_null_keys(baskets_df).withColumn(
            "source_rows", F.lit(1).cast("long")
        )

    def writers(self, baskets_df: DataFrame) -> dict[str, DataStreamWriter]:
        rejected_writer = events.rejected(baskets_df).writeStream.format("parquet")
        return {
            **super().writers(baskets_df),
            "rejected": rejected_writer.option("path", self.quarantine),
        }

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_exprs = {
            "price": "max(price)",
            "source_rows": "sum(source_rows)",
            "loaded_at": "min(loaded_at)",
        }
        if is_batch_pending(self.table, batch_id):
            self.table.upsert(batch_df, KEY_COLUMNS, merge_exprs, batch_id=batch_id)

    def read(self) -> DataFrame:
        weeks_late = timestamp_to_week(F.col("loaded_at")) - F.col("week")
        return self.table.read().withColumn("weeks_late", weeks_late).drop("loaded_at")


class LivePrices(StreamingTable):
    """Maximum and minimum price per product. The state is small enough for Spark's state store."""

    name = "live_prices"
    output_mode = "complete"

    def __init__(self, inputs: Inputs, workspace: Workspace):
        super().__init__(inputs, workspace)
        self.table = workspace.table(self.name, "prices")

    def changes(self, baskets_df: DataFrame) -> DataFrame:
        return (
            baskets_df.filter(F.col("product").isNotNull())
            .groupBy("product")
            .agg(
                F.max("price").alias("original_price"),
                F.min("price").alias("lowest_price"),
                F.count("price").alias("priced_rows"),
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class LiveBaskets(StreamingTable):
    """One row per week and shopper. A late-arriving row causes its basket to be recomputed."""

    name = "live_baskets"

    def __init__(self, inputs: Inputs, workspace: Workspace):
        super().__init__(inputs, workspace)
        self.purchases = self.part("purchases")
        self.table = self.part("baskets")

    def changes(self, baskets_df: DataFrame) -> DataFrame:
        return events.drop_null_keys(baskets_df).select(*KEY_COLUMNS, "price")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.purchases, batch_id):
            self.purchases.upsert(
                batch_df, KEY_COLUMNS, {"price": "max(price)"}, batch_id=batch_id
            )
        if is_batch_pending(self.table, batch_id):
            basket_key = ["week", "shopper"]
            baskets_df = events.aggregate_baskets(
                self.purchases.matching(batch_df.select(*basket_key))
            )
            latest_exprs = {
                name: f"max_by({name}, batch)"
                for name in baskets_df.drop(*basket_key).columns
            }
            updates_df = baskets_df.withColumn("batch", F.lit(batch_id).cast("long"))
            self.table.upsert(
                updates_df,
                basket_key,
                latest_exprs | {"batch": "max(batch)"},
                batch_id=batch_id,
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("batch")


class LiveProductHistory(StreamingTable):
    """Purchase count, reorder flag and recency per shopper and product, as of a split week."""

    name = "live_product_history"

    def __init__(
        self, inputs: Inputs, workspace: Workspace, split_week: int = PREDICTION_WEEK
    ):
        super().__init__(inputs, workspace)
        self.split_week = split_week
        self.table = self.part("history")

    def changes(self, baskets_df: DataFrame) -> DataFrame:
        return (
            events.drop_null_keys(baskets_df)
            .filter(F.col("week") < self.split_week)
            .select(*KEY_COLUMNS)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.table, batch_id):
            # Storing weeks as a set deduplicates rows. Its size is bounded by the number of weeks.
            purchase_weeks_df = events.aggregate_purchase_weeks(batch_df)
            self.table.upsert(
                purchase_weeks_df,
                ["shopper", "product"],
                events.MERGE_WEEKS_EXPRS,
                batch_id=batch_id,
            )

    def read(self) -> DataFrame:
        purchase_count = F.size("weeks")
        last_week = F.element_at("weeks", -1)
        return self.table.read().select(
            "shopper",
            "product",
            purchase_count.cast("long").alias("purchases"),
            (purchase_count > 1).cast("int").alias("reordered_product"),
            last_week.alias("last_week"),
            F.try_element_at("weeks", F.lit(-2)).alias("previous_week"),
            (self.split_week - last_week).alias("weeks_since_purchase"),
        )


class LiveCategoryWindows(StreamingTable):
    """Rolling purchase counts per shopper and category over the previous 3 and 5 calendar weeks."""

    name = "live_category_windows"
    key = ("week", "shopper", "category")
    spans = (3, 5)

    def __init__(self, inputs: Inputs, workspace: Workspace):
        super().__init__(inputs, workspace)
        self.catalogue = build_catalogue(inputs.products)
        self.purchases = self.part("purchases")
        self.table = self.part("windows")

    def changes(self, baskets_df: DataFrame) -> DataFrame:
        return self.catalogue.label(
            events.drop_null_keys(baskets_df).select(*KEY_COLUMNS),
            "category",
            how="inner",
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.purchases, batch_id):
            updates_df = batch_df.withColumn(
                "first_batch", F.lit(batch_id).cast("long")
            )
            merge_exprs = {
                "category": "max(category)",
                "first_batch": "min(first_batch)",
            }
            self.purchases.upsert(
                updates_df, KEY_COLUMNS, merge_exprs, batch_id=batch_id
            )
        if is_batch_pending(self.table, batch_id):
            # Counts are additive, so include only purchases first seen in this batch.
            matched_df = self.purchases.matching(batch_df.select(*KEY_COLUMNS))
            increments_df = self._windows(
                matched_df.filter(F.col("first_batch") == batch_id)
            )
            sum_exprs = {
                name: f"sum({name})" for name in increments_df.drop(*self.key).columns
            }
            self.table.upsert(increments_df, self.key, sum_exprs, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def _windows(self, purchases_df: DataFrame) -> DataFrame:
        """Compute window count increments, partitioned by shopper so summing needs no shuffle."""
        increment_cols = [
            coalesce_zero(F.when(F.col("age") <= window_size, F.col("count"))).alias(
                f"last_{window_size}_weeks"
            )
            for window_size in self.spans
        ]
        weekly_counts_df = (
            repartition_by_shopper(purchases_df).groupBy(*self.key).count()
        )
        return self._into_later_weeks(weekly_counts_df).select(
            *self.key, *increment_cols
        )

    def _into_later_weeks(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per later week whose lookback windows include it."""
        exploded_df = df.withColumn(
            "age", F.explode(F.sequence(F.lit(1), F.lit(max(self.spans))))
        )
        return exploded_df.withColumn("week", F.col("week") + F.col("age"))
