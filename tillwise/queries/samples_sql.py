"""Reference SQL for the queries in `samples` and the populations they sample from."""

from tillwise.queries.common_sql import build_features_cte

NEGATIVE_QUOTA = f"""{build_features_cte(86, chunked=True)},
strata AS (
    SELECT shopper, chunk, count(*) FILTER (target = 1 OR coupon = 'Yes') AS kept,
        count(*) FILTER (target = 0 AND coupon = 'No') AS negatives
    FROM listed LEFT JOIN (SELECT * FROM cells WHERE week < 86) USING (chunk, shopper)
    GROUP BY ALL),
draws AS (
    SELECT chunk, least(sum(kept), sum(negatives)) AS n, greatest(sum(negatives), 1) AS pool
    FROM strata GROUP BY ALL),
shares AS (
    SELECT *, negatives * n // pool AS whole,
        row_number() OVER (PARTITION BY chunk ORDER BY negatives * n % pool DESC, shopper) AS turn
    FROM strata JOIN draws USING (chunk))
SELECT shopper, chunk, kept, negatives,
    (whole + (turn <= n - sum(whole) OVER (PARTITION BY chunk))::INT)::BIGINT AS quota
FROM shares"""

_SELECT_LABELS = "SELECT week, shopper, product, target, coupon FROM cells"

TRAINING_LABELS = f"{build_features_cte(86)} {_SELECT_LABELS} WHERE week < 86"

VALIDATION_LABELS = f"{build_features_cte(89)} {_SELECT_LABELS} WHERE week >= 86"
