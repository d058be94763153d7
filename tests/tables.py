"""Helpers for building synthetic input tables."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.sources.schemas import SCHEMAS

HUGE_ID = 2**60 + 99


def make_week_timestamp(week: int, hours: int = 12) -> datetime:
    return datetime(2023, 1, 2) + timedelta(weeks=week, hours=hours)


def with_on_time_arrival(*rows: tuple) -> list[tuple]:
    """Add a same-week arrival timestamp to (week, shopper, product, amount) basket or coupon rows."""
    return [(*row, make_week_timestamp(row[0] or 0)) for row in rows]


def write_file(path: Path, table: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(input_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to `input_dir` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_file(
            input_dir / f"{table}.parquet" / "part-0.parquet",
            table,
            tables.get(table, []),
        )
    return str(input_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate a small grocery dataset covering the edge cases that the input tables allow."""
    rng = random.Random(seed)
    # Product 40 never sells, 41 sells without a price, and two categories have no count column.
    category_by_product = {
        -3: 0,
        2: 0,
        5: 1,
        7: 1,
        9: 1,
        10: 24,
        11: 31,
        12: -1,
        40: 7,
        41: 2,
        HUGE_ID: 2,
    }
    sold_products = [product for product in category_by_product if product != 40] + [
        777,
        778,
    ]

    # Active weeks per shopper. The shopper chunks include one with gaps, one that starts in a test
    # week, one that skips the week before the first test week, and one that ends early.
    all_weeks = [week for week in range(-2, 93) if week != 61]
    weeks_by_shopper = {
        0: all_weeks,
        1: all_weeks[::2],
        2: range(80, 90),
        55: range(70, 91),
        -1: range(0, 90, 7),
        -100: [3, 84, 85, 86, 88],
        100: [86, 87, 89],
        200: [1, 2, 3, 84, 86, 87],
        201: [4, 89],
        300: range(40),
        HUGE_ID: range(50, 90, 3),
        HUGE_ID + 1: range(83, 90),
    }
    # 55 and 201 are not in this table, 3 only has coupons, 4 only buys unknown products, 500 is inactive.
    shoppers = [0, 1, 2, 3, 4, -1, -100, 100, 200, 300, 500, HUGE_ID, HUGE_ID + 1]

    def sample_arrival_time(week: int) -> datetime:
        return make_week_timestamp(
            week + rng.choice([0] * 8 + [-1, 1, 2, 30]), rng.choice([0, 0, 167])
        )

    def sample_price(product: int) -> int | None:
        return (
            None if product == 41 else rng.choice([None, 0, -50, *range(100, 900, 37)])
        )

    baskets = with_on_time_arrival((5, 4, 777, 10), (6, 4, 777, None))
    coupons = []
    for shopper, weeks in weeks_by_shopper.items():
        for week in weeks:
            basket_size = len(sold_products) - 1 if shopper == 0 else rng.randint(1, 3)
            for product in rng.sample(sold_products, basket_size):
                for _ in range(rng.choice([1, 1, 1, 2, 3])):
                    baskets.append(
                        (
                            week,
                            shopper,
                            product,
                            sample_price(product),
                            sample_arrival_time(week),
                        )
                    )
    for shopper in [0, 1, 3, 55, -1, 100, 201, HUGE_ID]:
        for week in rng.sample(range(-1, 92), 25) + [61, 85, 86, 88]:
            for product in rng.choices([*sold_products, 40], k=3):
                discount = rng.choice([None, 0, -10, 100, 150, 10, 15, 25, 40])
                coupons.append(
                    (week, shopper, product, discount, sample_arrival_time(week))
                )
    for rows in (baskets, coupons):
        null_key_rows = with_on_time_arrival(
            (None, 1, 2, 990), (5, None, 5, 980), (5, 1, None, 7), (None,) * 4
        )
        rows += null_key_rows * 2 + [rows[40]] * (len(rows) // 2)
        rng.shuffle(rows)

    edge_case_scores = [None, float("nan"), -0.1, 1.5, 0.0, 1.0, 0.25, 0.25]
    scores = [
        (
            week,
            shopper,
            product,
            rng.choice([*edge_case_scores, rng.random(), rng.random()]),
        )
        for week in (61, 86, 87, 88, 89)
        for shopper in [*shoppers, 55]
        for product in rng.choices(sold_products, k=16)
    ]
    weights = [
        (
            product,
            rng.uniform(-3, -1),
            rng.uniform(1, 4),
            0.6,
            0.03,
            rng.uniform(-0.6, 0),
        )
        for product in [*category_by_product, 777]
        if product != 9
    ]
    slots = [
        (90, shopper, slot) for shopper in [*shoppers[1:], 55] for slot in range(6)
    ]
    titles = ["  Padded ", "", None, "Käse", "x" * 5_000]
    return {
        "baskets": baskets,
        "coupons": coupons,
        "shoppers": [(shopper,) for shopper in shoppers],
        "products": [
            (*product_category, rng.choice(titles))
            for product_category in category_by_product.items()
        ],
        "coupon_index": [
            *slots,
            *slots[:4],
            (89, 1, 0),
            (90, None, 0),
            (90, 1, None),
            (90, 0, -1),
        ],
        "stored_scores": scores,
        "response_model": weights,
        "param_sets": [
            (1, make_week_timestamp(3), 0.3, 2, 5, 0.8, 3),
            (7, make_week_timestamp(9), 0.2, 2, 1, 1.0, 2),
            (8, make_week_timestamp(9), 0.5, 4, 2, 1.0, 4),
        ],
    }
