"""Plain SQL equivalents of the ``fitted_settings`` models that can be expressed in SQL."""

from trendrank.plans.common_sql import STEPS_CTE


def _iteration_sql(iteration: int) -> str:
    return f"""pulls_{iteration} AS MATERIALIZED (
    SELECT bvid, count(*) AS steps, avg(view_gain) AS avg_gain, sum(view_gain) / sum(factor) AS pull
    FROM kept JOIN factors_{iteration - 1} USING (hour_of_day) GROUP BY bvid),
factors_{iteration} AS (
    SELECT hour_of_day, sum(view_gain) / sum(pull) AS factor
    FROM kept JOIN pulls_{iteration} USING (bvid) GROUP BY hour_of_day)"""


FIT_DECAY_RATES = f"""
WITH {STEPS_CTE}, centred AS (
    SELECT category, age - avg(age) OVER video AS x, ln(view_gain / step_hours) AS y,
        max(age) OVER video > min(age) OVER video AS has_aged
    FROM steps WHERE view_gain > 0 AND age BETWEEN 1 AND 72
    WINDOW video AS (PARTITION BY category, bvid))
SELECT category, count(*) AS steps,
    CASE WHEN bool_or(has_aged) THEN -sum(x * y) / sum(x * x) END AS decay_lambda,
    CASE WHEN decay_lambda > 0.000001 THEN ln(2) / decay_lambda END AS half_life_hours
FROM centred GROUP BY category"""

VIDEO_AND_HOUR_EFFECTS = f"""
WITH {STEPS_CTE}, kept AS MATERIALIZED (
    SELECT bvid, view_gain, hour(make_timestamp(epoch_us(collect_time))) AS hour_of_day
    FROM steps WHERE view_gain > 0),
factors_0 AS (SELECT DISTINCT hour_of_day, 1::DOUBLE AS factor FROM kept),
{", ".join(_iteration_sql(iteration) for iteration in range(1, 11))}
SELECT * FROM pulls_10"""
