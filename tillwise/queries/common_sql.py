"""Shared reference SQL fragments. They use dense grids, favouring clarity over performance."""

from tillwise.columns import (
    COUPON_COUNT_COLUMNS,
    LEVELS,
    count_column_name,
    recency_column_name,
)
from tillwise.config import CHUNK_SIZE, ROLLING_WINDOW_WEEKS

KEY_NOT_NULL = "week IS NOT NULL AND shopper IS NOT NULL AND product IS NOT NULL"
CHUNK_EXPR = f"(shopper - (shopper % {CHUNK_SIZE} + {CHUNK_SIZE}) % {CHUNK_SIZE}) // {CHUNK_SIZE}"

WITH_EVENTS = f"""
WITH shelves AS (SELECT product, category FROM products),
categories AS (SELECT DISTINCT category FROM products),
purchases AS (
    SELECT week, shopper, product, max(price) AS price FROM baskets WHERE {KEY_NOT_NULL} GROUP BY ALL),
offers AS (
    SELECT week, shopper, product, max(discount) AS discount
    FROM coupons WHERE {KEY_NOT_NULL} GROUP BY ALL),
prices AS (
    SELECT product, max(price) AS original_price
    FROM baskets WHERE product IS NOT NULL GROUP BY ALL),
combined AS (
    SELECT week, shopper, product, coalesce(target, 0) AS target, price,
        coalesce(coupon, 'No') AS coupon, coalesce(discount, 0) AS discount
    FROM (SELECT *, 1 AS target FROM purchases)
    FULL JOIN (SELECT *, 'Yes' AS coupon FROM offers) USING (week, shopper, product))"""


def build_features_cte(split_week: int, chunked: bool = False) -> str:
    """Build a WITH clause defining all feature tables for one split.

    The final CTE, `featured`, has a row for every (week, shopper, product) in the grid.
    """
    chunk_expr = CHUNK_EXPR if chunked else "0"
    coupon_counts_sql = ", ".join(
        f"count(discount) FILTER (category = {category}) AS {name}"
        for category, name in enumerate(COUPON_COUNT_COLUMNS)
    )
    return f"""{WITH_EVENTS},
listed AS (SELECT {chunk_expr} AS chunk, shopper FROM shoppers),
bought AS (
    SELECT {chunk_expr} AS chunk, * FROM purchases LEFT JOIN shelves USING (product)
    WHERE week <= {split_week}),
offered AS (
    SELECT {chunk_expr} AS chunk, * FROM offers LEFT JOIN shelves USING (product)
    WHERE week <= {split_week}),
past AS (SELECT * FROM bought WHERE week < {split_week}),
past_offers AS (SELECT * FROM offered WHERE week < {split_week}),
cells AS (
    SELECT chunk, week, shopper, product, category, coalesce(target, 0) AS target, price,
        coalesce(coupon, 'No') AS coupon, coalesce(discount, 0) AS discount
    FROM (SELECT DISTINCT chunk, week FROM bought) JOIN listed USING (chunk) CROSS JOIN shelves
    LEFT JOIN combined USING (week, shopper, product)),
product_history AS (
    SELECT shopper, product, count(*) / {split_week} AS ratio_product_count,
        (count(*) > 1)::INT AS reordered_product
    FROM past GROUP BY ALL),
category_history AS (
    SELECT shopper, category, count(week) / {split_week} AS ratio_category_count,
        (count(week) > 1)::INT AS reordered_category
    FROM (SELECT DISTINCT shopper FROM past) CROSS JOIN categories
    LEFT JOIN past USING (shopper, category) GROUP BY ALL),
category_flags AS (
    SELECT DISTINCT week, shopper, category, 'Yes' AS coupon_in_same_category
    FROM past_offers WHERE category IS NOT NULL),
offer_values AS (
    SELECT chunk, category, count(original_price * discount) AS valued_offers,
        avg(original_price * discount / 100) AS avg_categorical_discount
    FROM past_offers LEFT JOIN prices USING (product) GROUP BY ALL),
category_counts AS (
    SELECT week, shopper, {coupon_counts_sql}
    FROM (SELECT DISTINCT chunk, week FROM offered)
    JOIN (SELECT DISTINCT chunk, shopper FROM offered) USING (chunk)
    LEFT JOIN offered USING (week, shopper) GROUP BY ALL),
spending AS (
    SELECT shopper, avg(price) AS average_price_per_shopper,
        count(*) / max(n_weeks) AS average_basket_size
    FROM past JOIN (SELECT chunk, count(DISTINCT week) AS n_weeks FROM past GROUP BY ALL)
        USING (chunk)
    GROUP BY ALL),
variety AS (
    SELECT shopper, count(DISTINCT product) AS unique_products_per_shopper,
        count(DISTINCT category) AS unique_categories_per_shopper,
        count(DISTINCT product) FILTER (of_product > 1) / count(DISTINCT product)
            AS ratio_of_reordered_products,
        count(DISTINCT category) FILTER (of_category > 1) / nullif(count(DISTINCT category), 0)
            AS ratio_of_reordered_categories
    FROM (
        SELECT *, count(*) OVER (PARTITION BY shopper, product) AS of_product,
            count(*) OVER (PARTITION BY shopper, category) AS of_category
        FROM past)
    GROUP BY ALL),
merged AS (
    SELECT * REPLACE (
        coalesce(price, original_price * (1 - discount / 100)) AS price,
        coalesce(ratio_product_count, 0) AS ratio_product_count,
        coalesce(reordered_product, 0) AS reordered_product,
        coalesce(ratio_category_count, 0) AS ratio_category_count,
        coalesce(reordered_category, 0) AS reordered_category,
        coalesce(coupon_in_same_category, 'No') AS coupon_in_same_category)
    FROM cells LEFT JOIN prices USING (product)
    LEFT JOIN product_history USING (shopper, product)
    LEFT JOIN category_history USING (shopper, category)
    LEFT JOIN category_flags USING (week, shopper, category)
    LEFT JOIN offer_values USING (chunk, category)
    LEFT JOIN category_counts USING (week, shopper)
    LEFT JOIN spending USING (shopper) LEFT JOIN variety USING (shopper)),
{", ".join(_timing(level, split_week) for level in LEVELS)},
featured AS (
    SELECT * FROM merged
    JOIN (SELECT * EXCLUDE (purchases) FROM product_timing) USING (week, shopper, product)
    JOIN (SELECT * EXCLUDE (purchases) FROM category_timing) USING (week, shopper, category)
    UNION ALL BY NAME
    SELECT * FROM merged JOIN product_carry USING (shopper, product)
    JOIN category_carry USING (shopper, category) WHERE week = {split_week})"""


def _timing(level: str, split_week: int) -> str:
    """Build the CTEs `<level>_timing` (training weeks) and `<level>_carry` (test week)."""
    recency_column = recency_column_name(level)
    train_counts_sql = ", ".join(
        f"""if(week_no > {window_weeks}, sum(purchases) OVER (
            series ROWS BETWEEN {window_weeks} PRECEDING AND 1 PRECEDING), 0)::BIGINT
            AS {count_column_name(level, window_weeks)}"""
        for window_weeks in ROLLING_WINDOW_WEEKS
    )
    test_counts_sql = ", ".join(
        f"""CASE WHEN max(week) <> {split_week} - 1 THEN NULL WHEN count(*) < {window_weeks} THEN 0
            ELSE sum(purchases) FILTER (weeks_back <= {window_weeks}) END::BIGINT
            AS {count_column_name(level, window_weeks)}"""
        for window_weeks in ROLLING_WINDOW_WEEKS
    )
    return f"""
{level}_timing AS (
    SELECT week, shopper, {level}, purchases, {train_counts_sql},
        (week_no - coalesce(max(if(purchases > 0, week_no, NULL)) OVER (
            series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::INT AS {recency_column}
    FROM (
        SELECT week, shopper, {level}, sum(target)::BIGINT AS purchases,
            row_number() OVER (PARTITION BY shopper, {level} ORDER BY week) AS week_no
        FROM cells WHERE week < {split_week} GROUP BY week, shopper, {level})
    WINDOW series AS (PARTITION BY shopper, {level} ORDER BY week)),
{level}_carry AS (
    SELECT shopper, {level}, arg_max({recency_column}, week) + 1 AS {recency_column}, {test_counts_sql}
    FROM (
        SELECT *, row_number() OVER (PARTITION BY shopper, {level} ORDER BY week DESC) AS weeks_back
        FROM {level}_timing)
    GROUP BY shopper, {level})"""
