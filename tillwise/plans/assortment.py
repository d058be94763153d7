"""Product categories for a job: the grocer's shelf categories, or clusters learned from baskets."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tillwise.learning.clustering import cluster
from tillwise.learning.embedding import train_product_embeddings
from tillwise.operators.panel import Panel
from tillwise.sources.inputs import Inputs
from tillwise.sources.stored import Workspace

PANEL_TABLES = ("baskets", "coupons", "shoppers", "products")


@dataclass(frozen=True)
class Assortment:
    """Feature build inputs with a specific product categorisation.

    Attributes:
        name: Namespace that separates the stored folds of different categorisations.
        inputs: The input directory.
        products: DataFrame with `product` and `category` columns.
        vectors: Embeddings with `product` and `vector` columns, or None if the model uses none.
        basis: Input fingerprints and upstream versions that downstream results depend on.
    """

    name: str
    inputs: Inputs
    products: DataFrame
    vectors: DataFrame | None
    basis: dict[str, Any]

    @classmethod
    def shelved(cls, inputs: Inputs) -> "Assortment":
        """Create an assortment of the listed products using their shelf categories."""
        return cls(
            "shelf", inputs, inputs.products, None, inputs.fingerprint(*PANEL_TABLES)
        )

    @classmethod
    def learned(
        cls, inputs: Inputs, workspace: Workspace, before_week: int | None = None
    ) -> "Assortment":
        """Learn categories for the listed products from all weeks, or those before `before_week`.

        Products with no sales in that period are dropped.
        """
        learn_product_categories(inputs.before(before_week), workspace)
        return cls.stored(inputs, workspace)

    @classmethod
    def stored(cls, inputs: Inputs, workspace: Workspace) -> "Assortment":
        """Load the listed products' latest learned categories, regardless of the training data."""
        vectors = workspace.table("product_vectors").read()
        categories = workspace.table("product_categories").read()
        listed_products = categories.join(inputs.products, "product", "left_semi")
        categories_version = workspace.table("product_categories").version
        basis = {**inputs.fingerprint(*PANEL_TABLES), "categories": categories_version}
        return cls("learned", inputs, listed_products, vectors, basis)

    def panel(self) -> Panel:
        inputs = self.inputs
        return Panel.of(inputs.baskets, inputs.coupons, inputs.shoppers, self.products)


def learn_product_categories(
    inputs: Inputs, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Persist and return embeddings (`product_vectors`) and their clusters (`product_categories`)."""
    vectors_table = workspace.table("product_vectors")
    vectors = vectors_table.ensure(
        lambda: train_product_embeddings(inputs.baskets), inputs.fingerprint("baskets")
    )
    categories = workspace.table("product_categories").ensure(
        lambda: cluster(vectors, "product"), {"vectors": vectors_table.version}
    )
    return vectors, categories
