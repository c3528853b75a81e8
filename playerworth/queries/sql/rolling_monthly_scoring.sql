-- The sum of each account's terms.
SELECT account_id, register_date_utc8, model_version, sum(amount ORDER BY feature) AS pred
FROM {{prediction_terms}}
GROUP BY ALL
