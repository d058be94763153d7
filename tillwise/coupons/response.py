"""Expected revenue under the stored response model: one logistic regression per product.

The purchase log-odds are the sum of `intercept`, `w_history` times the shopper's historical weekly
purchase rate for the product, `w_coupon` and `w_discount` per percentage point if the product has
a coupon, and `w_category` if any product in its category has one. The expected revenue of a coupon
set is the sum of price times purchase probability over all scored products.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.columns import KEY_COLUMNS
from tillwise.config import DISCOUNT_PERCENTS, PREDICTION_WEEK
from tillwise.coupons.search import TIE_TOLERANCE, SearchRules, search_coupons
from tillwise.functions.values import (
    discount_value,
    discounted_price,
    coalesce_zero,
    sigmoid,
)
from tillwise.operators import events
from tillwise.operators.catalogue import Catalogue, compute_original_prices
from tillwise.operators.layout import materialize_by_shopper, union_all
from tillwise.operators.tasks import register_pickle_by_value
from tillwise.session import run_in_parallel
from tillwise.sources.scratch import materialize

register_pickle_by_value(__name__)


def scored_products(
    products: DataFrame, weights: DataFrame, baskets: DataFrame
) -> Catalogue:
    """Return a catalogue of the products that have both model weights and an original price."""
    prices = compute_original_prices(baskets).filter(
        F.col("original_price").isNotNull()
    )
    df = (
        products.select("product", "category")
        .join(weights, "product")
        .join(prices, "product")
    )
    return Catalogue.of(df, "product")


def probability(discount: Column, in_category: Column) -> Column:
    """Return the purchase probability for a row with model weights and `history`.

    A null discount means the product has no coupon.
    """
    coupon_effect = coalesce_zero(F.col("w_coupon") + F.col("w_discount") * discount)
    category_effect = coalesce_zero(F.when(in_category, F.col("w_category")))
    return sigmoid(_baseline_log_odds() + coupon_effect + category_effect)


def revenue(discount: Column, in_category: Column) -> Column:
    """Return the expected revenue: discounted price times purchase probability."""
    return discounted_price(coalesce_zero(discount)) * probability(
        discount, in_category
    )


@dataclass(frozen=True)
class ResponseModel:
    """Response model that scores the given shoppers for the week after their purchase history."""

    catalogue: Catalogue
    purchases: DataFrame
    shoppers: DataFrame
    week: int = PREDICTION_WEEK

    @classmethod
    def of(
        cls,
        baskets: DataFrame,
        shoppers: DataFrame,
        products: DataFrame,
        weights: DataFrame,
    ) -> "ResponseModel":
        catalogue = scored_products(products, weights, baskets)
        return cls(catalogue, events.purchases(baskets), shoppers.select("shopper"))

    def score(self, coupons: DataFrame | None = None) -> DataFrame:
        """Compute `price` and `probability` for every shopper-product pair, given `coupons`.

        `coupons` has the columns `shopper`, `product` and `discount`. In the result, `discount` is
        the shopper's maximum discount on the product, or null if there is no coupon.
        """
        discount = F.col("discount")
        past_purchases = self._past().withColumn("discount", _null_discount())
        pairs = self.catalogue.summarize(
            past_purchases if coupons is None else union_all([past_purchases, coupons]),
            self.shoppers,
            self._history(),
            F.max(discount).alias("discount"),
        )
        in_category = (
            F.count(discount).over(Window.partitionBy("shopper", "category")) > 0
        )
        return (
            pairs.withColumn(
                "in_category", F.lit(False) if coupons is None else in_category
            )
            .withColumn("price", discounted_price(coalesce_zero(discount)))
            .withColumn("probability", probability(discount, F.col("in_category")))
        )

    def compare(self, coupons: DataFrame) -> DataFrame:
        """Return each shopper's expected revenue and purchases with and without `coupons`."""
        metrics = {
            "revenue_without": revenue(_null_discount(), F.lit(False)),
            "revenue_with": F.col("price") * F.col("probability"),
            "purchases_without": probability(_null_discount(), F.lit(False)),
            "purchases_with": F.col("probability"),
        }
        agg_exprs = [F.sum(expr).alias(name) for name, expr in metrics.items()]
        totals = self.score(coupons).groupBy("shopper").agg(*agg_exprs)
        return self.shoppers.join(totals, "shopper", "left").fillna(0)

    def candidates(
        self,
        coupons: DataFrame | None = None,
        discounts: Sequence[int] = DISCOUNT_PERCENTS,
    ) -> DataFrame:
        """Return the expected revenue of adding each candidate (product, discount) to `coupons`.

        `revenue_without` is the baseline revenue of `coupons` alone. A new coupon affects only its
        own product and, if it is the first in its category, the rest of that category. Two window
        sums therefore avoid rescoring every product for each candidate.
        """
        discount, covered = F.col("discount"), F.lit(True)
        baseline = revenue(discount, F.col("in_category"))
        if_covered = revenue(discount, covered)
        delta = F.sum(if_covered - baseline).over(
            Window.partitionBy("shopper", "category")
        )
        return (
            self.score(coupons)
            .withColumn("elsewhere", delta - if_covered)
            .withColumn(
                "revenue_without", F.sum(baseline).over(Window.partitionBy("shopper"))
            )
            .withColumn("tried", F.explode(F.lit(list(discounts))))
            .withColumn("own", revenue(F.greatest("tried", discount), covered))
            .selectExpr(
                "shopper",
                "product",
                "tried AS discount",
                "revenue_without + elsewhere + own AS expected_revenue",
                "revenue_without",
            )
        )

    def best_single(self, discounts: Sequence[int] = DISCOUNT_PERCENTS) -> DataFrame:
        """Return each shopper's best single coupon, flagged `worthwhile` if it beats no coupon."""
        expected_revenue = F.col("expected_revenue")
        candidate = F.struct(
            "product", "discount", "expected_revenue", "revenue_without"
        )
        return (
            self.candidates(discounts=discounts)
            .withColumn(
                "highest", F.max(expected_revenue).over(Window.partitionBy("shopper"))
            )
            .filter(expected_revenue >= F.col("highest") - TIE_TOLERANCE)
            .groupBy("shopper")
            .agg(F.min(candidate).alias("winner"))
            .select("shopper", "winner.*")
            .withColumn(
                "worthwhile",
                expected_revenue > F.col("revenue_without") + TIE_TOLERANCE,
            )
        )

    def search(self, config: SearchRules = SearchRules()) -> DataFrame:
        """Select each shopper's coupons with `search_coupons`."""
        pairs = self.score().select(
            "shopper",
            "product",
            "category",
            "original_price",
            _baseline_log_odds().alias("usual_log_odds"),
            "w_coupon",
            "w_discount",
            "w_category",
        )
        return search_coupons(pairs, self.catalogue, LogisticRevenueModel, config)

    def cost(self, plan: DataFrame) -> DataFrame:
        """Return a plan's expected redemptions, revenue and cost per product and discount."""
        pair_keys = ["shopper", "product"]
        discount = F.col("discount")
        covered = F.lit(True)
        coupons = plan.groupBy(*pair_keys).agg(F.max(discount).alias("discount"))
        purchase_rates = self._past().groupBy(*pair_keys).agg(self._history())
        # A coupon always triggers its own category effect, so the shopper's other coupons cannot
        # change its redemption probability.
        redemption_prob = probability(discount, covered)
        return (
            coupons.join(purchase_rates, pair_keys, "left")
            .join(self.catalogue.lookup(), "product")
            .groupBy("product", "discount")
            .agg(
                F.count("*").alias("n_shoppers"),
                F.sum(redemption_prob).alias("expected_redemptions"),
                F.sum(revenue(discount, covered)).alias("expected_revenue"),
                F.sum(discount_value(discount) * redemption_prob).alias(
                    "expected_discount_cost"
                ),
            )
        )

    def _past(self) -> DataFrame:
        return self.purchases.filter(F.col("week") < self.week)

    def _history(self) -> Column:
        return (F.count("target") / self.week).alias("history")


def backtest(
    activity: DataFrame, shoppers: DataFrame, catalogue: Catalogue, weeks: Sequence[int]
) -> DataFrame:
    """Compare expected revenue under historical offers to actual revenue, per week and shopper."""

    def build_week_state(week: int) -> Column:
        is_current_week = F.col("week") == week
        n_prior_purchases = F.count_if((F.col("target") == 1) & (F.col("week") < week))
        return F.struct(
            (n_prior_purchases / week).alias("history"),
            F.max(
                F.when(is_current_week & F.col("offered"), coalesce_zero("discount"))
            ).alias("discount"),
            F.max(F.when(is_current_week, F.col("price"))).alias("paid"),
        )

    shopper_ids = shoppers.select("shopper")
    discount = F.col("discount")
    states = F.array(*[build_week_state(week) for week in weeks]).alias("states")
    if_covered, if_uncovered = (
        F.sum(revenue(discount, F.lit(flag))) for flag in (True, False)
    )
    category_aggs = {
        "n_offers": F.count(discount),
        "expected_revenue": F.when(F.count(discount) > 0, if_covered).otherwise(
            if_uncovered
        ),
        "actual_revenue": F.sum("paid"),
    }
    totals = (
        catalogue.summarize(activity, shopper_ids, states)
        .select("*", F.posexplode(F.lit(list(weeks))).alias("index", "week"))
        .withColumn("state", F.col("states")[F.col("index")])
        .select("*", "state.*")
        .groupBy("week", "shopper", "category")
        .agg(*[expr.alias(name) for name, expr in category_aggs.items()])
        .groupBy("week", "shopper")
        .agg(*[F.sum(name).alias(name) for name in category_aggs])
    )
    shopper_weeks = shopper_ids.withColumn("week", F.explode(F.lit(list(weeks))))
    return shopper_weeks.join(totals, ["week", "shopper"], "left").fillna(0)


def replay_plans(
    model: ResponseModel, activity: DataFrame, weeks: Sequence[int]
) -> DataFrame:
    """Aggregate actual weekly sales by whether a cell was `planned` by the search and `offered`.

    A cell is a (week, shopper, product) combination. Only planned, offered or purchased cells are
    materialized as rows; the rest are counted by subtraction.
    """
    spark = activity.sparkSession
    catalogue = model.catalogue
    filtered = catalogue.label(activity, how="inner").join(
        model.shoppers, "shopper", "left_semi"
    )
    history = materialize_by_shopper(filtered)

    def build_weekly_plan(week: int) -> DataFrame:
        plan = replace(
            model, purchases=history.filter("target = 1"), week=week
        ).search()
        return materialize(
            plan.selectExpr(f"{week} AS week", "shopper", "product", "1 AS picks")
        )

    group_cols = ["week", "planned", "offered"]
    metric_cols = ["cells", "purchases", "revenue"]
    agg_exprs = [
        F.count("*"),
        F.count_if(F.col("target") == 1),
        coalesce_zero(F.sum("price")),
    ]
    active_totals = materialize(
        union_all([history, *run_in_parallel(spark, build_weekly_plan, weeks)])
        .filter(F.col("week").isin(*weeks))
        .groupBy(*KEY_COLUMNS)
        .agg((F.count("picks") > 0).alias("planned"), *events.fact_aggregations())
        .fillna(False)
        .groupBy(*group_cols)
        .agg(*[expr.alias(name) for name, expr in zip(metric_cols, agg_exprs)])
    )
    n_cells = model.shoppers.select(F.count("*")).scalar() * catalogue.size
    weekly_aggs = [
        F.sum("cells").alias("cells"),
        F.bool_or("planned").alias("has_plan"),
    ]
    planned_weeks = active_totals.groupBy("week").agg(*weekly_aggs).filter("has_plan")
    inactive_totals = planned_weeks.select(
        "week", (n_cells - F.col("cells")).alias("cells")
    )
    return (
        union_all(
            [active_totals.join(planned_weeks, "week", "left_semi"), inactive_totals]
        )
        .fillna(False)
        .groupBy(*group_cols)
        .agg(*[coalesce_zero(F.sum(name)).alias(name) for name in metric_cols])
        .filter("cells > 0")
        .withColumn("purchase_rate", F.col("purchases") / F.col("cells"))
        .withColumn("revenue_per_cell", F.col("revenue") / F.col("cells"))
    )


class LogisticRevenueModel:
    """NumPy implementation of `ResponseModel.candidates` for one batch of shoppers."""

    def __init__(self, columns: Mapping[str, np.ndarray]):
        self.columns = {name: values[:, :, None] for name, values in columns.items()}
        _, self.category = np.unique(columns["category"][0], return_inverse=True)

    def with_one_more(
        self, current_discounts: np.ndarray, discounts: np.ndarray
    ) -> np.ndarray:
        current_discounts = current_discounts[:, :, None]
        baseline = self._revenue(
            current_discounts, self._category_sum(current_discounts) > 0
        )
        if_covered = self._revenue(current_discounts, True)
        adjustment = self._category_sum(if_covered - baseline) - if_covered
        candidate_revenue = self._revenue(
            np.maximum(current_discounts, discounts), True
        )
        return baseline.sum(axis=1, keepdims=True) + adjustment + candidate_revenue

    def _revenue(
        self, discount: np.ndarray, in_category: np.ndarray | bool
    ) -> np.ndarray:
        cols = self.columns
        coupon_effect = (
            cols["w_coupon"] * (discount > 0) + cols["w_discount"] * discount
        )
        log_odds = (
            cols["usual_log_odds"] + coupon_effect + cols["w_category"] * in_category
        )
        return cols["original_price"] * (1 - discount / 100) / (1 + np.exp(-log_odds))

    def _category_sum(self, values: np.ndarray) -> np.ndarray:
        """Replace each product's value with the sum over its category."""
        sums = np.zeros((len(values), self.category.max() + 1, 1))
        np.add.at(sums, (slice(None), self.category), values)
        return sums[:, self.category]


def _baseline_log_odds() -> Column:
    return F.col("intercept") + F.col("w_history") * coalesce_zero("history")


def _null_discount() -> Column:
    return F.lit(None).cast("int")
