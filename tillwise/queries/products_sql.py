"""Reference SQL for the queries in `products` that do not train a model."""

from tillwise.queries.common_sql import WITH_EVENTS

CO_PURCHASE_PAIRS = f"""{WITH_EVENTS},
counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS n FROM purchases)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS together,
    a.n AS baskets_a, b.n AS baskets_b,
    count(*) * (SELECT count(DISTINCT (week, shopper)) FROM purchases) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b USING (week, shopper)
WHERE a.product < b.product GROUP BY a.product, b.product, a.n, b.n"""
