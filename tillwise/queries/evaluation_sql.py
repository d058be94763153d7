"""Reference SQL for the `evaluation` queries."""

from tillwise.queries.common_sql import WITH_EVENTS

_BASE_CTE = f"""{WITH_EVENTS},
scored AS (
    SELECT week, shopper, product, max(score) AS score, coalesce(max(target), 0) AS target
    FROM stored_scores LEFT JOIN (SELECT *, 1 AS target FROM purchases)
        USING (week, shopper, product)
    WHERE isfinite(score) AND score BETWEEN 0 AND 1 GROUP BY ALL)"""

_COUNT_AGGREGATES = "count(target) AS n_rows, count(*) FILTER (target = 1) AS positives"

# Rank-sum (Mann-Whitney U) form of the AUC. Requires `mid_rank` from `_build_mid_rank_sql`.
_AUC_AGGREGATES = f"""{_COUNT_AGGREGATES},
    (sum(mid_rank) FILTER (target = 1) - positives * (positives + 1) / 2)
        / nullif(positives * (n_rows - positives), 0) AS auc"""


def _build_mid_rank_sql(table_name: str, partition_by: str) -> str:
    return f"""(
    SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY score NULLS FIRST)
        + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2 AS mid_rank
    FROM {table_name})"""


EVALUATE_STORED_PREDICTIONS = f"""{_BASE_CTE}
SELECT {_AUC_AGGREGATES},
    (SELECT param_set FROM param_sets ORDER BY saved_at DESC, param_set DESC LIMIT 1) AS param_set
FROM {_build_mid_rank_sql("scored", "week")} WHERE week = 89"""

WEEKLY_AUC = f"{_BASE_CTE} SELECT week, {_AUC_AGGREGATES} FROM {_build_mid_rank_sql('scored', 'week')} GROUP BY week"

AUC_BY_SHOPPER = f"""{_BASE_CTE}
SELECT week, shopper, {_AUC_AGGREGATES} FROM {_build_mid_rank_sql("scored", "week, shopper")} GROUP BY week, shopper"""

FOLD_LOG_LOSS = f"""{_BASE_CTE}
SELECT week, {_COUNT_AGGREGATES}, avg(-ln(greatest(if(target = 1, score, 1 - score), 1e-15))) AS log_loss
FROM scored GROUP BY ALL"""

SCORE_CALIBRATION = f"""{_BASE_CTE}
SELECT week, (1 + 10 * below // n)::INT AS decile, count(*) AS n_rows, min(score) AS min_score,
    max(score) AS max_score, avg(score) AS mean_score, avg(target) AS purchase_rate
FROM (
    SELECT *, rank() OVER (PARTITION BY week ORDER BY score) - 1 AS below,
        count(*) OVER (PARTITION BY week) AS n
    FROM scored)
GROUP BY ALL"""

TOP_SCORED_PRODUCTS = f"""{_BASE_CTE}
SELECT week, shopper,
    row_number() OVER (PARTITION BY week, shopper ORDER BY score DESC, product)::INT AS place,
    product, score, target
FROM scored QUALIFY place <= 5"""

HISTORY_BASELINE_AUC = f"""{WITH_EVENTS},
contests AS (
    SELECT split_week::INT AS split_week, baseline
    FROM range(86, 90) AS splits(split_week)
    CROSS JOIN (VALUES ('popularity'), ('frequency'), ('recency')) AS baselines(baseline)),
histories AS (
    SELECT split_week, baseline, shopper, product, max((week = split_week)::INT) AS target,
        count(*) FILTER (week < split_week) AS frequency,
        max(week) FILTER (week < split_week) AS recency
    FROM purchases CROSS JOIN contests GROUP BY ALL),
sales AS (
    SELECT split_week, baseline, product, sum(frequency) AS popularity FROM histories GROUP BY ALL),
scored AS (
    SELECT split_week, baseline, coalesce(target, 0) AS target,
        CASE baseline WHEN 'popularity' THEN coalesce(popularity, 0)
            WHEN 'frequency' THEN coalesce(frequency, 0) ELSE recency END AS score
    FROM contests CROSS JOIN shoppers CROSS JOIN shelves
    LEFT JOIN histories USING (split_week, baseline, shopper, product)
    LEFT JOIN sales USING (split_week, baseline, product))
SELECT split_week, baseline, {_AUC_AGGREGATES}
FROM contests LEFT JOIN {_build_mid_rank_sql("scored", "split_week, baseline")} USING (split_week, baseline)
GROUP BY split_week, baseline"""
