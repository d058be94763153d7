"""Reference SQL for the queries in `features`."""

from tillwise.columns import (
    COUPON_COUNT_COLUMNS,
    RECENCY_COLUMNS,
    ROLLING_COUNT_COLUMNS,
    SPENDING_COLUMNS,
    VARIETY_COLUMNS,
    count_column_names,
)
from tillwise.queries.common_sql import WITH_EVENTS, build_features_cte

_BASE_CTE = build_features_cte(86)

TRAIN_TEST_SPLIT = f"""{WITH_EVENTS}
SELECT table_name, week, shopper, product, if(week < 86, 'train', 'test') AS role, category,
    price, discount, target
FROM (
    SELECT 'baskets' AS table_name, 1 AS target, * FROM purchases
    UNION ALL BY NAME SELECT 'coupons' AS table_name, * FROM offers)
LEFT JOIN shelves USING (product)
WHERE week <= 86 AND shopper IN (SELECT shopper FROM shoppers)"""

CHUNK_CALENDAR = f"""{build_features_cte(86, chunked=True)}
SELECT chunk, week, row_number() OVER (PARTITION BY chunk ORDER BY week)::INT AS week_no
FROM past GROUP BY chunk, week"""

BASKET_LISTS = f"""{WITH_EVENTS}
SELECT week, shopper, list(product::VARCHAR ORDER BY product) AS products,
    count(*)::INT AS basket_size
FROM purchases GROUP BY ALL"""

ORIGINAL_PRICE = f"{WITH_EVENTS} SELECT * FROM prices"

COMBINE_BASKET_COUPON = f"""{WITH_EVENTS}
SELECT week, shopper, product, category, target, price, coupon, discount
FROM combined LEFT JOIN shelves USING (product)"""

SHOPPER_PRODUCT_HISTORY = f"{_BASE_CTE} SELECT * FROM product_history"
SHOPPER_CATEGORY_HISTORY = f"{_BASE_CTE} SELECT * FROM category_history"
SHOPPER_SPENDING = f"{_BASE_CTE} SELECT * FROM spending"
SHOPPER_VARIETY = f"{_BASE_CTE} SELECT * FROM variety"
COUPON_IN_SAME_CATEGORY = f"{_BASE_CTE} SELECT * FROM category_flags"
COUPON_CATEGORY_COUNTS = f"{_BASE_CTE} SELECT * FROM category_counts"

_CATEGORY_DISCOUNTS_JOIN = "categories LEFT JOIN offer_values USING (category)"

AVG_CATEGORICAL_DISCOUNT = f"{_BASE_CTE} SELECT category, avg_categorical_discount FROM {_CATEGORY_DISCOUNTS_JOIN}"

CHUNK_CATEGORY_DISCOUNT = f"""{build_features_cte(86, chunked=True)}
SELECT chunk, category, coalesce(valued_offers, 0) AS valued_offers, avg_categorical_discount
FROM (SELECT DISTINCT chunk FROM past_offers) CROSS JOIN categories
LEFT JOIN offer_values USING (chunk, category)"""

# One (table name, source relation, expression to sum) tuple per persisted feature table.
_FEATURE_TABLE_SPECS = [
    *[
        (name, "product_history", name)
        for name in ("ratio_product_count", "reordered_product")
    ],
    *[
        (name, "category_history", name)
        for name in ("ratio_category_count", "reordered_category")
    ],
    *[(name, "spending", name) for name in SPENDING_COLUMNS],
    *[(name, "variety", name) for name in VARIETY_COLUMNS],
    ("coupon_in_same_category", "category_flags", "1"),
    ("avg_categorical_discount", _CATEGORY_DISCOUNTS_JOIN, "avg_categorical_discount"),
    ("coupon_category_counts", "category_counts", " + ".join(COUPON_COUNT_COLUMNS)),
]

FEATURE_TABLES = _BASE_CTE + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) AS n_rows, count(*) - count({value_expr}) AS null_rows,
        coalesce(sum({value_expr}), 0)::DOUBLE AS total
    FROM {source}""" for name, source, value_expr in _FEATURE_TABLE_SPECS)

WEEKS_SINCE_PRODUCT = f"""{_BASE_CTE}
SELECT week, shopper, product, purchases::INT AS target, weeks_since_prior_product_order
FROM product_timing"""

WEEKS_SINCE_CATEGORY = f"""{_BASE_CTE}
SELECT week, shopper, category, (purchases > 0)::INT AS bought, weeks_since_prior_category_order
FROM category_timing"""

ROLLING_PRODUCT_COUNTS = f"""{_BASE_CTE}
SELECT week, shopper, product, {", ".join(count_column_names("product"))} FROM product_timing"""

ROLLING_CATEGORY_COUNTS = f"""{_BASE_CTE}
SELECT week, shopper, category, purchases, {", ".join(count_column_names("category"))}
FROM category_timing"""

WEEKS_SINCE_TEST = f"""{_BASE_CTE}
SELECT shopper, product, category, {", ".join(RECENCY_COLUMNS)}
FROM product_carry JOIN shelves USING (product) JOIN category_carry USING (shopper, category)"""

ROLLING_TEST_COUNTS = f"""{_BASE_CTE}
SELECT shopper, product, category, {", ".join(ROLLING_COUNT_COLUMNS)}
FROM listed CROSS JOIN shelves LEFT JOIN product_carry USING (shopper, product)
LEFT JOIN category_carry USING (shopper, category)"""

POINT_IN_TIME_FEATURES = f"""{WITH_EVENTS},
shelved AS (SELECT * FROM combined LEFT JOIN shelves USING (product))
SELECT own.week, own.shopper, own.product, own.target,
    count(*) FILTER (earlier.product = own.product) AS product_purchases,
    if(own.category IS NULL, NULL, count(*) FILTER (earlier.category = own.category))
        AS category_purchases,
    own.week - max(earlier.week) FILTER (earlier.product = own.product) AS weeks_since_purchase,
    (SELECT max(price) FROM purchases WHERE product = own.product AND week < own.week)
        AS known_price,
    avg(earlier.price) AS average_price
FROM shelved AS own LEFT JOIN shelved AS earlier
    ON earlier.shopper = own.shopper AND earlier.week < own.week AND earlier.target = 1
GROUP BY own.week, own.shopper, own.product, own.target, own.category"""
