"""Reference SQL for the queries in `reports`, with exact baselines for approximate results."""

from tillwise.queries.common_sql import WITH_EVENTS

_BASE_CTE = f"""{WITH_EVENTS},
calendar AS (
    SELECT week, row_number() OVER (ORDER BY week) AS week_no FROM purchases GROUP BY week),
cells AS (
    SELECT week_no, shopper, product, category, coalesce(target, 0) AS target,
        coalesce(coupon, 'No') AS coupon, coalesce(discount, 0) AS discount
    FROM calendar CROSS JOIN shoppers CROSS JOIN shelves
    LEFT JOIN combined USING (week, shopper, product))"""

_PURCHASE_RATE_AGGREGATES = (
    "count(*) AS cells, sum(target)::BIGINT AS purchases, avg(target) AS purchase_rate"
)

COUPON_REDEMPTION = f"""{WITH_EVENTS}
SELECT week, category, count(*) AS offers, sum(target)::BIGINT AS redeemed,
    avg(target) AS redemption_rate,
    count(*) FILTER (target = 1 AND NOT EXISTS (
        SELECT * FROM purchases AS earlier
        WHERE earlier.shopper = combined.shopper AND earlier.product = combined.product
            AND earlier.week < combined.week)) AS first_purchases,
    coalesce(sum(price), 0)::BIGINT AS revenue,
    coalesce(sum(original_price * discount / 100) FILTER (target = 1), 0) AS discount_cost
FROM combined JOIN shelves USING (product) LEFT JOIN prices USING (product)
WHERE coupon = 'Yes' GROUP BY week, category"""

DISCOUNT_RESPONSE = f"""{_BASE_CTE},
rates AS (SELECT product, discount, {_PURCHASE_RATE_AGGREGATES} FROM cells GROUP BY ALL)
SELECT rates.*, rates.purchase_rate / nullif(usual.purchase_rate, 0) AS lift
FROM rates LEFT JOIN rates AS usual ON usual.product = rates.product AND usual.discount = 0"""

CATEGORY_COUPON_SPILLOVER = f"""{_BASE_CTE}
SELECT category, exposure, {_PURCHASE_RATE_AGGREGATES}
FROM (
    SELECT *, CASE WHEN coupon = 'Yes' THEN 'own'
        WHEN bool_or(coupon = 'Yes') OVER (PARTITION BY week_no, shopper, category) THEN 'rival'
        ELSE 'none' END AS exposure
    FROM cells)
GROUP BY ALL"""

REPURCHASE_BY_RECENCY = f"""{_BASE_CTE}
SELECT category, weeks_since::INT AS weeks_since, coupon, {_PURCHASE_RATE_AGGREGATES}
FROM (
    SELECT *, week_no - max(if(target = 1, week_no, NULL)) OVER (
        PARTITION BY shopper, product ORDER BY week_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS weeks_since
    FROM cells)
WHERE weeks_since IS NOT NULL GROUP BY ALL"""

EXACT_SHOPPER_VARIETY = f"""{WITH_EVENTS}
SELECT shopper, count(DISTINCT product) AS products, count(DISTINCT category) AS categories,
    count(DISTINCT week) AS weeks
FROM purchases LEFT JOIN shelves USING (product) WHERE week < 86 GROUP BY ALL"""

EXACT_PRODUCT_REACH = f"""{WITH_EVENTS}
SELECT later::INT AS week, product, span_weeks, count(DISTINCT shopper) AS shoppers
FROM range(1, 91) AS weeks(later) CROSS JOIN (VALUES (3), (5), (15), (30)) AS spans(span_weeks)
JOIN purchases ON purchases.week BETWEEN later - span_weeks AND later - 1 GROUP BY ALL"""
