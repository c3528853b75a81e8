-- The accounts' terms, summed per week and feature.
WITH terms AS (SELECT *, date_trunc('week', register_date_utc8)::DATE AS week_start FROM {{prediction_terms}}),
weeks AS (SELECT week_start, count(DISTINCT account_id) AS accounts FROM terms GROUP BY week_start)
SELECT week_start, feature, sum(amount) AS contribution, sum(amount) / accounts AS per_account
FROM terms JOIN weeks USING (week_start)
GROUP BY week_start, feature, accounts
