"""Reference SQL for the queries in `revenue`."""

from tillwise.config import SPLIT_WEEKS, INITIAL_DISCOUNTS
from tillwise.queries.common_sql import WITH_EVENTS

WITH_SCORED_PRODUCTS = f"""{WITH_EVENTS},
scored_products AS (
    SELECT * FROM shelves JOIN response_model USING (product) JOIN prices USING (product)
    WHERE original_price IS NOT NULL)"""


def _build_pairs_cte(week: int) -> str:
    return f"""{WITH_SCORED_PRODUCTS},
pairs AS (
    SELECT shopper, scored_products.*, coalesce(n, 0) / {week} AS history
    FROM shoppers CROSS JOIN scored_products
    LEFT JOIN (
        SELECT shopper, product, count(*) AS n FROM purchases WHERE week < {week} GROUP BY ALL)
        USING (shopper, product)),
start_set AS (
    SELECT shopper, slot, product, {list(INITIAL_DISCOUNTS)}[slot + 1] AS discount
    FROM shoppers CROSS JOIN (
        SELECT product, row_number() OVER (ORDER BY product)::INT - 1 AS slot FROM scored_products)
    WHERE slot < {len(INITIAL_DISCOUNTS)})"""


_BASE_CTE = _build_pairs_cte(90)

_NO_COUPONS = "(SELECT * FROM start_set WHERE false)"


def build_probability_sql(discount: str, has_category_coupon: str) -> str:
    """Build the purchase probability expression. A null `discount` means no coupon."""
    return f"""1 / (1 + exp(-(intercept + w_history * history + if({has_category_coupon}, w_category, 0)
        + coalesce(w_coupon + w_discount * {discount}, 0))))"""


def build_revenue_sql(discount: str, has_category_coupon: str) -> str:
    return f"original_price * (1 - coalesce({discount}, 0) / 100) * ({build_probability_sql(discount, has_category_coupon)})"


def _build_coupon_state_sql(coupons: str) -> str:
    """Build a subquery of shopper-product pairs with discount `held` and category flag `covered`."""
    return f"""(
    SELECT *, count(held) OVER (PARTITION BY shopper, category) > 0 AS covered
    FROM pairs
    LEFT JOIN (SELECT shopper, product, max(discount) AS held FROM {coupons} GROUP BY ALL)
        USING (shopper, product))"""


def _build_candidate_revenue_sql(coupons: str) -> str:
    """Build a subquery of the expected revenue after adding each candidate to `coupons`.

    Revenue is summed over other categories, other products in the category and the product itself.
    """
    return f"""(
    SELECT shopper, product, discount, held, revenue_without,
        elsewhere + {build_revenue_sql("greatest(discount, held)", "true")} AS expected_revenue
    FROM (
        SELECT *, sum(as_is) OVER (PARTITION BY shopper) AS revenue_without,
            revenue_without - sum(as_is) OVER shelf + sum(rivalled) OVER shelf - rivalled
                AS elsewhere
        FROM (
            SELECT *, {build_revenue_sql("held", "covered")} AS as_is, {build_revenue_sql("held", "true")} AS rivalled
            FROM {_build_coupon_state_sql(coupons)})
        WINDOW shelf AS (PARTITION BY shopper, category))
    CROSS JOIN (VALUES (15), (20), (25), (30)) AS levels(discount))"""


def _build_best_candidates_sql(candidates: str) -> str:
    return f"""(
    SELECT * FROM {candidates}
    QUALIFY expected_revenue >= max(expected_revenue) OVER (PARTITION BY shopper) - 1e-6)"""


def _build_plan_cte(candidate_filter: str = "true", week: int = 90) -> str:
    """Build a WITH clause for one greedy pass over the slots, ending in the `plan` CTE."""
    n_slots = len(INITIAL_DISCOUNTS)
    slot_ctes = []
    for slot in range(n_slots):
        other_slots = f"(SELECT * FROM set_{slot} WHERE slot <> {slot})"
        candidates = f"(SELECT * FROM {_build_candidate_revenue_sql(other_slots)} WHERE {candidate_filter})"
        slot_ctes.append(f"""
set_{slot + 1} AS MATERIALIZED (
    {other_slots} UNION ALL (
    SELECT shopper, {slot}, product, discount, expected_revenue
    FROM {_build_best_candidates_sql(candidates)}
    LEFT JOIN (SELECT shopper, product, discount, slot FROM set_{slot} WHERE slot = {slot})
        USING (shopper, product, discount)
    QUALIFY row_number() OVER (
        PARTITION BY shopper ORDER BY slot NULLS LAST, product, discount) = 1))""")
    return f"""{_build_pairs_cte(week)},
set_0 AS (
    SELECT *, NULL::DOUBLE AS expected_revenue FROM start_set
    WHERE (SELECT count(*) FROM scored_products) >= {n_slots}),
{",".join(slot_ctes)},
plan AS (SELECT * FROM set_{n_slots})"""


INITIAL_COUPONS = f"{_BASE_CTE} SELECT * FROM start_set"

SCORE_PREDICTION_WEEK = f"""{_BASE_CTE}
SELECT shopper, product, coalesce(held, 0) AS discount,
    original_price * (1 - coalesce(held, 0) / 100) AS price,
    {build_probability_sql("held", "covered")} AS probability
FROM {_build_coupon_state_sql("start_set")}"""

EXPECTED_REVENUE = f"""{_BASE_CTE}
SELECT shopper, coalesce(sum({build_revenue_sql("NULL", "false")}), 0) AS revenue_without,
    coalesce(sum({build_revenue_sql("held", "covered")}), 0) AS revenue_with,
    coalesce(sum({build_probability_sql("NULL", "false")}), 0) AS purchases_without,
    coalesce(sum({build_probability_sql("held", "covered")}), 0) AS purchases_with
FROM shoppers LEFT JOIN {_build_coupon_state_sql("start_set")} USING (shopper) GROUP BY ALL"""

COUPON_CANDIDATE_REVENUE = f"""{_BASE_CTE}
SELECT shopper, product, discount, expected_revenue
FROM {_build_candidate_revenue_sql("(SELECT * FROM start_set WHERE slot <> 0)")}"""

BEST_SINGLE_COUPON = f"""{_BASE_CTE}
SELECT shopper, product, discount, expected_revenue, revenue_without,
    expected_revenue > revenue_without + 1e-6 AS worthwhile
FROM {_build_best_candidates_sql(_build_candidate_revenue_sql(_NO_COUPONS))}
QUALIFY row_number() OVER (PARTITION BY shopper ORDER BY product, discount) = 1"""

GREEDY_COUPONS = f"{_build_plan_cte()} SELECT * FROM plan"

GREEDY_DISTINCT_COUPONS = f"{_build_plan_cte('held IS NULL')} SELECT * FROM plan"

COUPON_PLAN_COST = f"""{_build_plan_cte()}
SELECT product, held AS discount, count(*) AS n_shoppers,
    sum({build_probability_sql("held", "covered")}) AS expected_redemptions,
    sum({build_revenue_sql("held", "covered")}) AS expected_revenue,
    sum(original_price * held / 100 * ({build_probability_sql("held", "covered")})) AS expected_discount_cost
FROM {_build_coupon_state_sql("plan")} WHERE held IS NOT NULL GROUP BY ALL"""

PUBLISH_COUPON_PLAN = f"""{_build_plan_cte()}
SELECT week, shopper, coupon, if(product IS NULL, 'unfilled', 'issued') AS status, product,
    discount, title
FROM (
    SELECT DISTINCT week, shopper, coupon FROM coupon_index
    WHERE week = 90 AND shopper IS NOT NULL AND coupon IS NOT NULL)
LEFT JOIN (SELECT *, slot AS coupon FROM plan) USING (shopper, coupon)
LEFT JOIN products USING (product)"""

REVENUE_BACKTEST = f"""{WITH_SCORED_PRODUCTS},
visits AS (SELECT week::INT AS week, shopper FROM range(86, 90) AS weeks(week) CROSS JOIN shoppers),
cells AS (
    SELECT *, bool_or(coupon = 'Yes') OVER (PARTITION BY week, shopper, category) AS covered,
        if(coupon = 'Yes', discount, NULL) AS held,
        (SELECT count(*) FROM purchases AS earlier
            WHERE (earlier.shopper, earlier.product) = (visits.shopper, scored_products.product)
                AND earlier.week < visits.week) / week AS history
    FROM visits CROSS JOIN scored_products LEFT JOIN combined USING (week, shopper, product))
SELECT week, shopper, count(held) AS n_offers,
    coalesce(sum({build_revenue_sql("held", "covered")}), 0) AS expected_revenue,
    coalesce(sum(price), 0)::BIGINT AS actual_revenue
FROM visits LEFT JOIN cells USING (week, shopper) GROUP BY ALL"""

COUPON_PLAN_BACKTEST = " UNION ALL ".join(f"""({_build_plan_cte(week=week)}
    SELECT {week} AS week, coalesce(picked, false) AS planned,
        coalesce(coupon = 'Yes', false) AS offered, count(*) AS cells,
        count(*) FILTER (target = 1) AS purchases, coalesce(sum(price), 0)::BIGINT AS revenue,
        count(*) FILTER (target = 1) / count(*) AS purchase_rate,
        coalesce(sum(price), 0) / count(*) AS revenue_per_cell
    FROM (SELECT DISTINCT shopper FROM plan) CROSS JOIN scored_products
    LEFT JOIN (SELECT DISTINCT shopper, product, true AS picked FROM plan) USING (shopper, product)
    LEFT JOIN (SELECT * FROM combined WHERE week = {week}) USING (shopper, product)
    GROUP BY planned, offered)""" for week in SPLIT_WEEKS)
