"""Coordinate ascent search for each shopper's coupons, optimizing one slot at a time.

Shoppers are independent, so the data is partitioned by shopper and each task processes its
partition in batches. All slots and sweeps run in a single pass, so candidates are never
materialized as rows or shuffled.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.config import DISCOUNT_PERCENTS, INITIAL_DISCOUNTS
from tillwise.operators.dimension import Dimension
from tillwise.operators.layout import repartition_by_shopper
from tillwise.operators.tasks import register_pickle_by_value, rebatch_by_group

register_pickle_by_value(__name__)

# Revenues within this tolerance, in cents, are treated as tied.
TIE_TOLERANCE = 1e-6

PLAN_SCHEMA = (
    "shopper long, slot int, product long, discount int, start_revenue double, "
    "slot_revenue double, final_revenue double, sweeps int"
)


@dataclass(frozen=True)
class SearchRules:
    """Search space and stopping criterion for the coupon search.

    Attributes:
        discounts: Allowed discount percentages, positive and in ascending order.
        start_discounts: Initial discount per slot. Slot n is initialized with the nth product.
        converge: Whether to sweep over all slots until nothing changes, instead of only once.
        allow_repeats: Whether multiple slots may select the same product. Duplicates count as a
            single coupon with the highest discount.
    """

    discounts: tuple[int, ...] = DISCOUNT_PERCENTS
    start_discounts: tuple[int, ...] = INITIAL_DISCOUNTS
    converge: bool = False
    allow_repeats: bool = True

    def __post_init__(self) -> None:
        if min(self.discounts) <= 0 or list(self.discounts) != sorted(
            set(self.discounts)
        ):
            raise ValueError("discounts must be positive and ascending")
        if not self.start_discounts or not set(self.start_discounts) <= set(
            self.discounts
        ):
            raise ValueError(
                "each slot needs a start discount out of the discounts on offer"
            )


class RevenueModel(Protocol):
    """Interface for computing expected revenue for one batch of shoppers."""

    def with_one_more(
        self, current_discounts: np.ndarray, discounts: np.ndarray
    ) -> np.ndarray:
        """Return total revenue after adding each candidate, shaped [shopper, product, discount].

        `current_discounts[shopper, product]` is the discount already assigned, or 0 if none.
        """


# Builds the model from a batch's columns, each shaped [shopper, product].
ModelFactory = Callable[[Mapping[str, np.ndarray]], RevenueModel]


def build_initial_coupons(
    shoppers: DataFrame, catalogue: Dimension, config: SearchRules = SearchRules()
) -> DataFrame:
    """Build the initial coupon set for the search: the lowest product ids, one per slot."""
    slots = F.posexplode(F.lit(list(config.start_discounts))).alias("slot", "discount")
    products = catalogue.lookup("position", "product")
    coupons = shoppers.select("shopper", slots).join(
        products, F.col("slot") == F.col("position")
    )
    return coupons.select("shopper", "slot", "product", "discount")


def search_coupons(
    pairs: DataFrame,
    catalogue: Dimension,
    model_factory: ModelFactory,
    config: SearchRules,
) -> DataFrame:
    """Select coupons for every shopper in `pairs`.

    `pairs` must have one row of numeric columns per shopper and catalogue product. The result has
    one row per shopper and slot, or is empty if there are more slots than products. `slot_revenue`
    is the revenue of the whole coupon set immediately after that slot was last optimized.
    """
    n_products = catalogue.size
    if n_products < len(config.start_discounts):
        return pairs.sparkSession.createDataFrame([], PLAN_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, n_products):
            columns = {
                name: table[name].to_numpy().reshape(-1, n_products)
                for name in table.column_names
            }
            yield _search_batch(columns, model_factory(columns), config)

    sorted_pairs = repartition_by_shopper(pairs).sortWithinPartitions(
        "shopper", "product"
    )
    return sorted_pairs.mapInArrow(search_partition, PLAN_SCHEMA)


def _search_batch(
    columns: Mapping[str, np.ndarray], model: RevenueModel, config: SearchRules
) -> pa.RecordBatch:
    shoppers = columns["shopper"][:, 0]
    products = columns["product"][0]
    if (columns["shopper"] != shoppers[:, None]).any() or (
        columns["product"] != products
    ).any():
        raise ValueError("each shopper needs exactly one row per product")
    discounts = np.array(config.discounts)
    n_slots = len(config.start_discounts)
    shopper_idx = np.arange(len(shoppers))

    # Coupons are indexed by product, then discount. Ties keep the current coupon if it is among
    # the best, and otherwise go to the lowest index.
    initial = np.arange(n_slots) * len(discounts) + np.searchsorted(
        discounts, config.start_discounts
    )
    selected = np.tile(initial, (len(shoppers), 1))
    slot_revenue = np.zeros(selected.shape)
    start_revenue = None
    sweeps = np.zeros(len(shoppers), np.int32)
    is_active = np.ones(len(shoppers), bool)
    while is_active.any():
        sweeps += is_active
        previous = selected.copy()
        for slot in range(n_slots):
            fixed_discounts = _build_discount_matrix(
                np.delete(selected, slot, axis=1), len(products), discounts
            )
            revenue = model.with_one_more(fixed_discounts, discounts)
            if not config.allow_repeats:
                revenue[fixed_discounts > 0] = -np.inf
            revenue = revenue.reshape(len(shoppers), -1)
            if start_revenue is None:
                start_revenue = revenue[shopper_idx, selected[:, slot]]
            is_best = revenue >= revenue.max(axis=1, keepdims=True) - TIE_TOLERANCE
            keep_current = is_best[shopper_idx, selected[:, slot]]
            selected[:, slot] = np.where(
                keep_current, selected[:, slot], is_best.argmax(axis=1)
            )
            slot_revenue[:, slot] = revenue[shopper_idx, selected[:, slot]]
        is_active = (selected != previous).any(axis=1) & config.converge

    return pa.record_batch(
        {
            "shopper": np.repeat(shoppers, n_slots),
            "slot": np.tile(np.arange(n_slots, dtype=np.int32), len(shoppers)),
            "product": products[selected // len(discounts)].ravel(),
            "discount": discounts[selected % len(discounts)].ravel().astype(np.int32),
            "start_revenue": np.repeat(start_revenue, n_slots),
            "slot_revenue": slot_revenue.ravel(),
            "final_revenue": np.repeat(slot_revenue[:, -1], n_slots),
            "sweeps": np.repeat(sweeps, n_slots),
        }
    )


def _build_discount_matrix(
    coupons: np.ndarray, n_products: int, discounts: np.ndarray
) -> np.ndarray:
    """Convert coupon indices to a [shopper, product] matrix of maximum discounts, 0 if none."""
    matrix = np.zeros((len(coupons), n_products))
    product_idx, discount_idx = np.divmod(coupons, len(discounts))
    np.maximum.at(
        matrix, (np.arange(len(coupons))[:, None], product_idx), discounts[discount_idx]
    )
    return matrix
