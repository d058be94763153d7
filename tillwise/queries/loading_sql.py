"""Reference SQL for the queries in `loading`."""

from tillwise.queries.common_sql import KEY_NOT_NULL, WITH_EVENTS

LOAD_BASKETS = f"""
SELECT week, shopper, product, max(price) AS price, count(*) AS source_rows
FROM baskets WHERE {KEY_NOT_NULL} GROUP BY ALL"""

LOAD_COUPONS = f"""
SELECT week, shopper, product, max(discount) AS discount, count(*) AS source_rows
FROM coupons WHERE {KEY_NOT_NULL} GROUP BY ALL"""


def _build_validation_sql(
    table: str, amount_col: str, invalid_amount_predicate: str
) -> str:
    rules = {
        "null_key": f"NOT ({KEY_NOT_NULL})",
        "null_amount": f"{amount_col} IS NULL",
        "bad_amount": invalid_amount_predicate,
        "bad_week": "week NOT BETWEEN 0 AND 89",
        "unlisted_shopper": "shopper IS NOT NULL AND shopper NOT IN (SELECT shopper FROM shoppers)",
        "unlisted_product": "product IS NOT NULL AND product NOT IN (SELECT product FROM products)",
        "repeated_key": f"{KEY_NOT_NULL} AND copy_no > 1",
        "conflicting_key": f"{KEY_NOT_NULL} AND amounts > 1",
    }
    numbered_rows_sql = f"""
        SELECT *, row_number() OVER copies AS copy_no,
            count(DISTINCT {amount_col}) OVER copies AS amounts
        FROM {table} WINDOW copies AS (PARTITION BY week, shopper, product)"""
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{rule}' AS rule,
            count(*) FILTER ({violation_predicate}) AS bad_rows, count(*) AS total_rows FROM ({numbered_rows_sql})"""
        for rule, violation_predicate in rules.items()
    )


VALIDATE_INPUTS = f"""
{_build_validation_sql("baskets", "price", "price < 1")}
UNION ALL {_build_validation_sql("coupons", "discount", "discount NOT BETWEEN 1 AND 100")}"""

MERGE_LATE_BASKETS = f"""
SELECT week, shopper, product,
    first(price ORDER BY loaded_at DESC, price DESC) FILTER (price IS NOT NULL) AS price,
    min(delivery) AS first_delivery, max(delivery) AS last_delivery
FROM (
    SELECT *, CASE WHEN loaded_at < '2024-01-01' THEN 1 WHEN loaded_at < '2024-07-01' THEN 2
        ELSE 3 END AS delivery
    FROM baskets WHERE {KEY_NOT_NULL})
GROUP BY ALL"""

HISTORY_WEEKLY_UPSERT = f"""{WITH_EVENTS}
SELECT shopper, product, count(*) AS purchases, max(week) AS last_week,
    count(*) / 90 AS ratio_product_count, (count(*) > 1)::INT AS reordered_product,
    CASE WHEN min(week) >= 86 THEN 'inserted' WHEN max(week) < 86 THEN 'kept'
        ELSE 'updated' END AS status
FROM purchases WHERE week < 90 GROUP BY ALL"""

LATE_ROWS_RESTATEMENT = f"""
WITH arrivals AS (
    SELECT week, shopper, product, min(loaded_at) AS arrived
    FROM baskets WHERE {KEY_NOT_NULL} GROUP BY ALL),
counts AS (
    SELECT split_week::INT AS split_week, shopper, product,
        count(*) FILTER (arrived < DATE '2023-01-02' + 7 * split_week::INT) AS known_purchases,
        count(*) AS final_purchases
    FROM arrivals JOIN range(1, 91) AS splits(split_week) ON week < split_week GROUP BY ALL)
SELECT *, known_purchases / split_week AS known_ratio, final_purchases / split_week AS final_ratio,
    final_purchases > 1 AND known_purchases <= 1 AS reorder_flipped
FROM counts WHERE known_purchases <> final_purchases"""
