"""Reference SQL for the `datasets` queries.

The choice of sampled negatives is unspecified, so for training sets the SQL returns all candidate
rows.
"""

from tillwise.columns import (
    COUPON_COUNT_COLUMNS,
    FEATURE_TABLE_COLUMNS,
    FINAL_COLUMNS,
    FLAG_COLUMNS,
    ID_COLUMNS,
    MERGED_COLUMNS,
    SPENDING_COLUMNS,
    VARIETY_COLUMNS,
)
from tillwise.config import SPLIT_WEEKS
from tillwise.queries.common_sql import build_features_cte

_FEATURED_COLUMNS_SQL = ", ".join(FEATURE_TABLE_COLUMNS)
_NUMERIC_COLUMNS = sorted(
    set(FEATURE_TABLE_COLUMNS) - {*ID_COLUMNS, *FLAG_COLUMNS, "week", "target"}
)

FULL_TABLE = f"{build_features_cte(86)} SELECT * EXCLUDE (chunk) FROM cells"

MERGE_FEATURES = (
    f"{build_features_cte(89)} SELECT {', '.join(MERGED_COLUMNS)} FROM merged"
)

TRAINING_PREVIEW = (
    f"{MERGE_FEATURES} WHERE week < 89 ORDER BY week, shopper, product LIMIT 5"
)

FEATURED_TEST = f"{build_features_cte(86)} SELECT {_FEATURED_COLUMNS_SQL} FROM featured WHERE week = 86"

TRAINING_CELLS = f"{build_features_cte(86)} SELECT {_FEATURED_COLUMNS_SQL} FROM featured WHERE week < 86"

_POINT_IN_TIME_FEATURES_SQL = ", ".join(
    f"""{prior_count_sql} / greatest(week, 1) AS ratio_{level}_count,
    ({prior_count_sql} > 1)::INT AS reordered_{level}"""
    for level, prior_count_sql in {
        "product": "count(*) FILTER (target = 1) OVER of_product",
        "category": "count(*) FILTER (target = 1) OVER of_category",
    }.items()
)
_PRIOR_WEEKS_WINDOW = "ORDER BY week RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_COALESCED_COUPON_COUNTS = ", ".join(
    f"coalesce({name}, 0) AS {name}" for name in COUPON_COUNT_COLUMNS
)
_LOOKAHEAD_COLUMNS_SQL = ", ".join(
    ["original_price", "avg_categorical_discount", *SPENDING_COLUMNS, *VARIETY_COLUMNS]
)


def build_point_in_time_cells_sql(split_week: int) -> str:
    """Build the query for grid rows before `split_week`, with point-in-time correct features."""
    return f"""{build_features_cte(split_week)},
weeks AS (SELECT DISTINCT week FROM combined),
known_prices AS (
    SELECT weeks.week, product, max(price) AS original_price
    FROM weeks JOIN purchases ON purchases.week < weeks.week GROUP BY ALL),
known_discounts AS (
    SELECT weeks.week, category, avg(original_price * discount / 100) AS avg_categorical_discount
    FROM weeks JOIN (SELECT * FROM offered JOIN known_prices USING (week, product)) AS made
        ON made.week < weeks.week
    GROUP BY ALL),
known_habits AS (
    SELECT week, shopper, avg(price) AS average_price_per_shopper,
        count(*) / max(n_weeks) AS average_basket_size,
        count(DISTINCT product) AS unique_products_per_shopper,
        count(DISTINCT category) AS unique_categories_per_shopper,
        count(DISTINCT product) FILTER (of_product > 1) / count(DISTINCT product)
            AS ratio_of_reordered_products,
        count(DISTINCT category) FILTER (of_category > 1) / nullif(count(DISTINCT category), 0)
            AS ratio_of_reordered_categories
    FROM (
        SELECT calendar.*, shopper, product, category, price,
            count(*) OVER (PARTITION BY calendar.week, shopper, product) AS of_product,
            count(*) OVER (PARTITION BY calendar.week, shopper, category) AS of_category
        FROM (
            SELECT week, row_number() OVER (ORDER BY week) - 1 AS n_weeks FROM past GROUP BY week
        ) AS calendar JOIN past ON past.week < calendar.week)
    GROUP BY ALL),
known AS (
    SELECT {_FEATURED_COLUMNS_SQL}
    FROM (SELECT * EXCLUDE ({_LOOKAHEAD_COLUMNS_SQL}) FROM featured WHERE week < {split_week})
    LEFT JOIN known_prices USING (week, product) LEFT JOIN known_discounts USING (week, category)
    LEFT JOIN known_habits USING (week, shopper))
SELECT * REPLACE (original_price * (1 - discount / 100) AS price, {_POINT_IN_TIME_FEATURES_SQL}, {_COALESCED_COUPON_COUNTS})
FROM known
WINDOW of_product AS (PARTITION BY shopper, product {_PRIOR_WEEKS_WINDOW}),
    of_category AS (PARTITION BY shopper, category {_PRIOR_WEEKS_WINDOW})"""


POINT_IN_TIME_TRAINING_CELLS = build_point_in_time_cells_sql(86)

FINAL_TRAINING_CELLS = f"""{build_features_cte(90, chunked=True)}
SELECT chunk, {", ".join(FINAL_COLUMNS)} FROM featured WHERE week < 90"""

FOLD_CELLS = " UNION ALL ".join(f"""({build_features_cte(week, chunked=True)}
    SELECT {week} AS split_week, if(week < {week}, 'train', 'test') AS role, chunk, {_FEATURED_COLUMNS_SQL}
    FROM featured WHERE week = {week} OR {week} = 86)""" for week in SPLIT_WEEKS)

CV_FOLDS_RESTART = f"""
SELECT split_week, role, chunk,
    if(role = 'test', count(*), least(count(*), 2 * count(*) FILTER (kept))) AS n_rows,
    count(*) FILTER (target = 1) AS positives, count(*) FILTER (coupon = 'Yes') AS couponed,
    count(DISTINCT shopper) FILTER (kept) AS n_shoppers, split_week < 88 AS reused
FROM (SELECT *, target = 1 OR coupon = 'Yes' AS kept FROM ({FOLD_CELLS}))
GROUP BY split_week, role, chunk"""

MODEL_INPUT_VECTORS = f"""
SELECT shopper, product, target, [
        (SELECT count(*) FROM shoppers WHERE shopper < test.shopper),
        (SELECT count(*) FROM products WHERE product < test.product),
        (SELECT count(DISTINCT category) FROM products WHERE category < test.category),
        (coupon = 'Yes')::INT, (coupon_in_same_category = 'Yes')::INT, {", ".join(_NUMERIC_COLUMNS)}
    ]::DOUBLE[] AS features
FROM ({FEATURED_TEST}) AS test"""

_TEST_WEEK_CELLS = " UNION ALL ".join(
    f"({build_features_cte(week)} SELECT {_FEATURED_COLUMNS_SQL} FROM featured WHERE week = {week})"
    for week in SPLIT_WEEKS
)
_PROFILED_COLUMNS = ["target", *_NUMERIC_COLUMNS]

FOLD_FEATURE_STATISTICS = f"""
SELECT week AS split_week, feature, count(*) AS n_rows, count(*) - count(amount) AS null_rows,
    count(*) FILTER (amount = 0) AS zero_rows, min(amount) AS min_value, max(amount) AS max_value,
    avg(amount) AS mean_value
FROM (
    SELECT week, unnest({_PROFILED_COLUMNS}) AS feature,
        unnest([{", ".join(_PROFILED_COLUMNS)}]::DOUBLE[]) AS amount
    FROM ({_TEST_WEEK_CELLS}))
GROUP BY ALL"""

_CATEGORY_COUPON_COUNTS = ", ".join(
    f"(SELECT count(*) FROM held WHERE category = {category}) AS {name}"
    for category, name in enumerate(COUPON_COUNT_COLUMNS)
)

PREDICTION_TABLE = f"""{build_features_cte(90, chunked=True)},
held AS (
    SELECT product, category, [15, 20, 20, 25, 30][row_number() OVER (ORDER BY product)] AS off
    FROM products QUALIFY off IS NOT NULL),
planned AS (
    SELECT * REPLACE (
            coalesce(ratio_product_count, 0) AS ratio_product_count,
            coalesce(reordered_product, 0) AS reordered_product,
            coalesce(ratio_category_count, 0) AS ratio_category_count,
            coalesce(reordered_category, 0) AS reordered_category),
        90 AS week, coalesce(off, 0) AS discount, if(off IS NULL, 'No', 'Yes') AS coupon,
        original_price * (1 - coalesce(off, 0) / 100) AS price,
        if(category IN (SELECT category FROM held), 'Yes', 'No') AS coupon_in_same_category,
        {_CATEGORY_COUPON_COUNTS}
    FROM listed CROSS JOIN shelves LEFT JOIN held USING (product, category)
    LEFT JOIN prices USING (product) LEFT JOIN offer_values USING (chunk, category)
    LEFT JOIN product_history USING (shopper, product)
    LEFT JOIN category_history USING (shopper, category)
    LEFT JOIN product_carry USING (shopper, product)
    LEFT JOIN category_carry USING (shopper, category)
    LEFT JOIN spending USING (shopper) LEFT JOIN variety USING (shopper))
SELECT chunk, {", ".join(name for name in FINAL_COLUMNS if name != "target")} FROM planned"""
