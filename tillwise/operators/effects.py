"""Reports on historical coupon effectiveness.

The reports cover all cells of the dense grid, but read only cells with a purchase or an offer.
The number of remaining cells is derived from the grid's dimensions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.values import discount_value, coalesce_zero, to_yes_no
from tillwise.operators.catalogue import Catalogue
from tillwise.operators.dimension import Dimension
from tillwise.operators.grid import Grid
from tillwise.operators.layout import union_all


def compute_redemption_stats(activity: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Total offers, redemptions, first purchases, revenue and discount cost by week and category."""
    is_purchase = F.col("target") == 1
    first_week = F.min(F.when(is_purchase, F.col("week"))).over(
        Window.partitionBy("shopper", "product")
    )
    offers = activity.withColumn("first_week", first_week).filter("offered")
    discount_cost = discount_value(F.col("discount"))
    return (
        catalogue.label(offers, "category", "original_price", how="inner")
        .groupBy("week", "category")
        .agg(
            F.count("*").alias("offers"),
            F.sum("target").alias("redeemed"),
            F.avg("target").alias("redemption_rate"),
            F.count_if(F.col("week") == F.col("first_week")).alias("first_purchases"),
            coalesce_zero(F.sum("price")).alias("revenue"),
            coalesce_zero(F.sum(F.when(is_purchase, discount_cost))).alias(
                "discount_cost"
            ),
        )
    )


def compute_discount_lift(activity: DataFrame, grid: Grid) -> DataFrame:
    """Compute the purchase rate per product and discount, and its `lift` over no discount."""
    discount = F.col("discount")
    grid_activity = grid.restrict(activity).withColumn(
        "discount", coalesce_zero(discount)
    )
    zero_discount_rows = grid.catalogue.rows.select(
        "product", F.lit(0).alias("discount")
    )
    discount_counts = (
        union_all([grid_activity, zero_discount_rows])
        .groupBy("product", "discount")
        .agg(
            F.count_if(discount != 0).alias("cells"),
            coalesce_zero(F.sum("target")).alias("purchases"),
        )
    )
    product_window = Window.partitionBy("product")
    discount_counts = discount_counts.withColumn(
        "discounted", F.sum("cells").over(product_window)
    )
    undiscounted_cells = grid.cells_per_product() - F.col("discounted")
    rates = _with_purchase_rate(
        discount_counts.withColumn(
            "cells", F.when(discount == 0, undiscounted_cells).otherwise(F.col("cells"))
        )
    )
    baseline_rate = F.max(F.when(discount == 0, F.col("purchase_rate"))).over(
        product_window
    )
    return rates.drop("discounted").withColumn(
        "lift", F.try_divide("purchase_rate", baseline_rate)
    )


def compute_spillover_rates(activity: DataFrame, grid: Grid) -> DataFrame:
    """Compute purchase rates by category and coupon exposure: 'own', 'rival' or 'none'."""
    is_purchase = F.col("target") == 1
    is_offered = F.col("offered")
    n_products = F.col("n_products")
    weekly_counts = (
        grid.restrict(activity)
        .groupBy("week", "shopper", "category")
        .agg(
            F.count_if(is_offered).alias("offers"),
            F.count_if(is_purchase & is_offered).alias("redeemed"),
            F.count_if(is_purchase & ~is_offered).alias("others"),
        )
    )
    is_exposed = F.col("offers") > 0
    offered_cells = coalesce_zero(F.sum("offers"))
    exposed_cells = F.count_if(is_exposed) * n_products

    def build_outcome(exposure: str, cells: Column, purchases: Column) -> Column:
        total_purchases = coalesce_zero(F.sum(purchases)).alias("purchases")
        return F.struct(
            F.lit(exposure).alias("exposure"), cells.alias("cells"), total_purchases
        )

    outcomes = F.array(
        build_outcome("own", offered_cells, F.col("redeemed")),
        build_outcome(
            "rival", exposed_cells - offered_cells, F.when(is_exposed, F.col("others"))
        ),
        build_outcome(
            "none",
            F.col("all_cells") - exposed_cells,
            F.when(~is_exposed, F.col("others")),
        ),
    )
    category_sizes = grid.catalogue.rows.groupBy("category").agg(
        F.count("*").alias("n_products")
    )
    categories = Dimension.of(category_sizes, "category")
    return _with_purchase_rate(
        categories.label(
            union_all([weekly_counts, categories.rows.select("category")]), "n_products"
        )
        .withColumn("all_cells", grid.cells_per_product() * n_products)
        .groupBy("category", "n_products", "all_cells")
        .agg(outcomes.alias("outcomes"))
        .select("category", F.inline("outcomes"))
    )


def compute_repurchase_rates(activity: DataFrame, grid: Grid) -> DataFrame:
    """Compute purchase rates by category, grid weeks since the last purchase, and coupon flag.

    Each purchase starts an interval that ends at the next purchase or the end of the calendar.
    An interval of n weeks contains one cell at each recency from 1 to n, so cell counts can be
    derived by counting intervals by length.
    """
    pair_window = Window.partitionBy("shopper", "product").orderBy("index")
    prior_window = pair_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    index = F.col("index")
    is_purchase = F.col("target") == 1
    last_purchase_index = F.max(F.when(is_purchase, index))
    gap_columns = {
        "since": index - last_purchase_index.over(prior_window),
        "weeks_left": F.when(
            index == last_purchase_index.over(full_window),
            F.size(grid.weeks) - 1 - index,
        ),
    }

    # Count every cell in an interval as having no coupon and no purchase. Each event then
    # subtracts its own cell and adds it back with the actual values.
    intervals = F.expr("""stack(4,
        1,     if(target = 1, since, NULL), false,    1, 0,
        1,     weeks_left,                  false,    1, 0,
        since, since,                       false,   -1, 0,
        since, since,                       offered,  1, target
    )""").alias("first", "last", "has_coupon", "cells", "purchases")
    aggregations = [
        F.sum("cells").alias("cells"),
        F.sum("purchases").alias("purchases"),
    ]
    return _with_purchase_rate(
        grid.restrict(activity)
        .withColumns(gap_columns)
        .select("category", intervals)
        .filter(F.col("last") >= 1)
        .groupBy("category", "first", "last", "has_coupon")
        .agg(*aggregations)
        .withColumn("weeks_since", F.explode(F.sequence("first", "last")))
        .groupBy(
            "category", "weeks_since", to_yes_no(F.col("has_coupon")).alias("coupon")
        )
        .agg(*aggregations)
    )


def _with_purchase_rate(counts: DataFrame) -> DataFrame:
    rate = F.try_divide("purchases", "cells")
    return counts.filter(F.col("cells") > 0).withColumn("purchase_rate", rate)
