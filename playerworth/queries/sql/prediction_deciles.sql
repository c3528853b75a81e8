-- The mature accounts of each model version, ranked by one window and cut into tenths.
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY model_version ORDER BY round(pred, 6) DESC, account_id) AS place,
           count(*) OVER (PARTITION BY model_version) AS n,
           sum(label) OVER (PARTITION BY model_version) AS revenue
    FROM {{scored_cohorts}}
    WHERE register_date_utc8 <= DATE '2023-01-15'
)
SELECT model_version,
       (10 * (place - 1) // n + 1)::INTEGER AS decile,
       count(*) AS accounts,
       avg(pred) AS pred_ltv,
       avg(label) AS true_ltv,
       sum(label) / nullif(any_value(revenue), 0) AS revenue_share
FROM ranked
GROUP BY ALL
