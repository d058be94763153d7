"""The product catalogue, with categories and prices."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.dimension import Dimension


class Catalogue(Dimension):
    """The product dimension. Every product has a `category`."""

    @cached_property
    def categories(self) -> Dimension:
        if self.is_small:
            distinct_categories = self.local.group_by("category").aggregate([])
            return Dimension.of_local(
                self.rows.sparkSession, distinct_categories, "category"
            )
        return Dimension.of(self.rows.select("category").distinct(), "category")

    def place(self, df: DataFrame, join_key: str) -> DataFrame:
        """Add all product columns and `category_position`, joining on `product` or `position`."""
        categories = self.categories.lookup().withColumnRenamed(
            "position", "category_position"
        )
        return df.join(self.lookup(), join_key).join(categories, "category")


def compute_original_prices(baskets: DataFrame) -> DataFrame:
    """Estimate each product's undiscounted price as the maximum price paid.

    All rows are used, including test weeks, so this feature has look-ahead bias.
    """
    return (
        baskets.filter(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.max("price").alias("original_price"))
    )


def build_catalogue(products: DataFrame) -> Catalogue:
    return Catalogue.of(products.select("product", "category"), "product")


def priced_products(products: DataFrame, baskets: DataFrame) -> Catalogue:
    """Build the catalogue with `original_price`, which is null if no price was recorded."""
    product_categories = products.select("product", "category")
    return Catalogue.of(
        product_categories.join(compute_original_prices(baskets), "product", "left"),
        "product",
    )
