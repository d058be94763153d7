"""Reference SQL for the final state of the streaming tables, computed over the full input."""

from tillwise.queries.common_sql import KEY_NOT_NULL, WITH_EVENTS
from tillwise.queries.revenue_sql import (
    WITH_SCORED_PRODUCTS,
    build_probability_sql,
    build_revenue_sql,
)

STREAM_PURCHASE_INGEST = f"""
SELECT week, shopper, product, max(price) AS price, count(*) AS source_rows,
    floor((min(loaded_at)::DATE - DATE '2023-01-02') / 7)::INT - week AS weeks_late
FROM baskets WHERE {KEY_NOT_NULL} GROUP BY week, shopper, product"""

STREAM_ORIGINAL_PRICE = """
SELECT product, max(price) AS original_price, min(price) AS lowest_price,
    count(price) AS priced_rows
FROM baskets WHERE product IS NOT NULL GROUP BY ALL"""

STREAM_BASKET_LISTS = f"""{WITH_EVENTS}
SELECT week, shopper, list(product::VARCHAR ORDER BY product) AS products,
    count(*)::INT AS basket_size, coalesce(sum(price), 0)::BIGINT AS basket_value
FROM purchases GROUP BY ALL"""

STREAM_BASKET_COUPON_MATCH = f"""{WITH_EVENTS}
SELECT week, shopper, product, discount, purchases.week IS NOT NULL AS redeemed, price
FROM offers LEFT JOIN purchases USING (week, shopper, product)"""

STREAM_PRODUCT_HISTORY = f"""{WITH_EVENTS}
SELECT shopper, product, count(*) AS purchases, (count(*) > 1)::INT AS reordered_product,
    max(week) AS last_week, list(week ORDER BY week DESC)[2] AS previous_week,
    90 - max(week) AS weeks_since_purchase
FROM purchases WHERE week < 90 GROUP BY ALL"""

STREAM_CATEGORY_WINDOWS = f"""{WITH_EVENTS}
SELECT (purchases.week + age)::INT AS week, shopper, category,
    count(*) FILTER (age <= 3) AS last_3_weeks, count(*) AS last_5_weeks
FROM purchases JOIN shelves USING (product) CROSS JOIN range(1, 6) AS ages(age) GROUP BY ALL"""

STREAM_OFFER_SCORING = f"""{WITH_SCORED_PRODUCTS}
SELECT week, shopper, product, discount, {build_probability_sql("discount", "true")} AS probability,
    {build_revenue_sql("discount", "true")} AS expected_revenue
FROM (
    SELECT week, shopper, product, coalesce(discount, 0) AS discount,
        if(week < 1, 0, (
            SELECT count(*) FROM purchases AS earlier
            WHERE earlier.shopper = offers.shopper AND earlier.product = offers.product
                AND earlier.week < offers.week) / week) AS history
    FROM offers)
JOIN scored_products USING (product)"""
