"""Column names and ordering for the feature tables."""

from tillwise.config import N_CATEGORIES, ROLLING_WINDOW_WEEKS

KEY_COLUMNS = ["week", "shopper", "product"]

# Aggregation levels for the purchase history features.
LEVELS = ("product", "category")


def recency_column_name(level: str) -> str:
    return f"weeks_since_prior_{level}_order"


def count_column_name(level: str, window_weeks: int) -> str:
    return f"count_of_{level}_order_last_{window_weeks}_weeks"


def count_column_names(level: str) -> list[str]:
    return [
        count_column_name(level, window_weeks) for window_weeks in ROLLING_WINDOW_WEEKS
    ]


RECENCY_COLUMNS = [recency_column_name(level) for level in LEVELS]
ROLLING_COUNT_COLUMNS = [name for level in LEVELS for name in count_column_names(level)]
COUPON_COUNT_COLUMNS = [f"c_cat_{category}" for category in range(N_CATEGORIES)]
SPENDING_COLUMNS = ["average_price_per_shopper", "average_basket_size"]
VARIETY_COLUMNS = [
    "unique_products_per_shopper",
    "unique_categories_per_shopper",
    "ratio_of_reordered_products",
    "ratio_of_reordered_categories",
]

MERGED_COLUMNS = [
    *KEY_COLUMNS,
    "category",
    "target",
    "price",
    "discount",
    "coupon",
    "original_price",
    "ratio_product_count",
    "reordered_product",
    "ratio_category_count",
    "reordered_category",
    "coupon_in_same_category",
    "avg_categorical_discount",
    *COUPON_COUNT_COLUMNS,
    *SPENDING_COLUMNS,
    *VARIETY_COLUMNS,
]
FEATURE_TABLE_COLUMNS = [*MERGED_COLUMNS, *RECENCY_COLUMNS, *ROLLING_COUNT_COLUMNS]

# The model used for the coupon search excludes category recency.
FINAL_COLUMNS = [
    name for name in FEATURE_TABLE_COLUMNS if name != recency_column_name("category")
]

# IDs are unordered categoricals, and flags are 'Yes' or 'No'. All other features are numeric.
ID_COLUMNS = ["shopper", "product", "category"]
FLAG_COLUMNS = ["coupon", "coupon_in_same_category"]

# Row metadata and the label, which must never be used as model inputs.
NON_FEATURE_COLUMNS = ["split_week", "role", "chunk", "week", "target"]
