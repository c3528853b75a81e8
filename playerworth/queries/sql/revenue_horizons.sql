-- Payments before the run date, summed up to each horizon.
SELECT account_id, accounts.register_date,
       coalesce(sum(paid) FILTER (life_day <= 60), 0)::DOUBLE AS revenue_60,
       coalesce(sum(paid) FILTER (life_day <= 90), 0)::DOUBLE AS revenue_90,
       coalesce(sum(paid) FILTER (life_day <= 120), 0)::DOUBLE AS revenue_120,
       coalesce(sum(paid) FILTER (life_day <= 180), 0)::DOUBLE AS revenue_180,
       (DATE '2023-08-01' - accounts.register_date)::INTEGER AS observed_days,
       DATE '2023-08-01' - accounts.register_date >= 180 AS mature
FROM {{new_accounts}} AS accounts
LEFT JOIN (SELECT * FROM {{life_events}} WHERE real_date < DATE '2023-08-01') AS events USING (account_id)
GROUP BY account_id, accounts.register_date
