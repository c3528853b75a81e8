-- Exact revenue per paying account and horizon.
SELECT account_id, register_date,
       count(*) AS payments,
       coalesce(sum(paid) FILTER (life_day <= 7), 0)::DECIMAL(30, 6) AS revenue_7,
       coalesce(sum(paid) FILTER (life_day <= 60), 0)::DECIMAL(30, 6) AS revenue_60,
       coalesce(sum(paid) FILTER (life_day <= 90), 0)::DECIMAL(30, 6) AS revenue_90,
       coalesce(sum(paid) FILTER (life_day <= 120), 0)::DECIMAL(30, 6) AS revenue_120,
       sum(paid)::DECIMAL(30, 6) AS revenue_180
FROM {{life_events}}
WHERE paid IS NOT NULL AND life_day <= 180 AND register_date >= DATE '2023-01-01'
GROUP BY account_id, register_date
