"""DuckDB reference SQL for the dataset queries."""

from barloom.operators.features import MODEL_INPUTS
from barloom.plans.panels_sql import FEATURE_PANEL


def _with_forward_return(horizon: int, name: str) -> str:
    return f"""
    SELECT ticker, trade_date, {", ".join(MODEL_INPUTS)},
           lead(close_px, {horizon}) OVER (PARTITION BY ticker ORDER BY trade_date) / nullif(close_px, 0) - 1 AS {name}
    FROM ({FEATURE_PANEL})
    QUALIFY {" AND ".join(f"{column} IS NOT NULL" for column in (*MODEL_INPUTS, name))}
    """


LABELLED_DATASET = f"SELECT *, (forward_return > 0)::INTEGER AS target FROM ({_with_forward_return(1, 'forward_return')})"

CONTINUOUS_TARGET_DATASET = _with_forward_return(5, "target")

CLASS_BALANCE = f"""
SELECT ticker, count(*) FILTER (target = 0) AS n_down, count(*) FILTER (target = 1) AS n_up,
       n_up / count(*) AS up_ratio,
       sum(sum(target)) OVER () / sum(count(*)) OVER () AS overall_up_ratio
FROM ({LABELLED_DATASET})
GROUP BY ticker
"""

_NUMBERED_DATES = f"""
SELECT *, dense_rank() OVER (ORDER BY trade_date) - 1 AS date_no, count(DISTINCT trade_date) OVER () AS n
FROM ({LABELLED_DATASET})
"""

_SPLIT_DATASET = f"""
SELECT *, CASE WHEN date_no < 4 * n // 5 THEN 'train' ELSE 'test' END AS split FROM ({_NUMBERED_DATES})
"""

TIME_SPLIT = f"SELECT ticker, trade_date, split, target FROM ({_SPLIT_DATASET})"

WALK_FORWARD_SPLITS = f"""
SELECT fold, ticker, trade_date, CASE WHEN place < 3 * n // 5 THEN 'train' ELSE 'test' END AS split, target
FROM (
    SELECT *, date_no - 3 * (fold - 1) * n // 50 AS place
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM ({_NUMBERED_DATES}))
)
WHERE place >= 0 AND place < 3 * n // 5 + n // 10
"""


def _standardize_sql(name: str) -> str:
    mean, stddev = (
        f"{aggregate}({name}) FILTER (split = 'train') OVER ()"
        for aggregate in ("avg", "stddev_pop")
    )
    return f"({name} - {mean}) / CASE WHEN {stddev} < 1e-12 THEN 1 ELSE {stddev} END AS {name}"


STANDARDIZE_FEATURES = f"""
SELECT ticker, trade_date, split, target, {", ".join(map(_standardize_sql, MODEL_INPUTS))}
FROM ({_SPLIT_DATASET})
QUALIFY bool_or(split = 'train') OVER ()
"""

CLASSIFICATION_METRICS = f"""
WITH ranked AS (
    SELECT split, target = 1 AS is_up, -mom_5d > 0 AS called_up,
           rank() OVER (PARTITION BY split ORDER BY -mom_5d)
               + (count(*) OVER (PARTITION BY split, mom_5d) - 1) / 2 AS place
    FROM ({_SPLIT_DATASET})
)
SELECT split, count(*) AS n_samples, avg((is_up = called_up)::INTEGER) AS accuracy,
       coalesce(avg(is_up::INTEGER) FILTER (called_up), 0) AS precision_up,
       coalesce(avg(called_up::INTEGER) FILTER (is_up), 0) AS recall_up,
       coalesce(2 * precision_up * recall_up / nullif(precision_up + recall_up, 0), 0) AS f1,
       (avg(place) FILTER (is_up) - (count(*) FILTER (is_up) + 1) / 2)
           / nullif(count(*) FILTER (NOT is_up), 0) AS roc_auc,
       avg(called_up::INTEGER) AS pct_predicted_up, avg(is_up::INTEGER) AS pct_actual_up
FROM ranked
GROUP BY split
"""
