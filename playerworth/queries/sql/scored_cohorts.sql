-- Each prediction beside the account's week, channel and revenue.
SELECT scores.*, date_trunc('week', scores.register_date_utc8)::DATE AS week_start,
       channel, first_week_paid, label
FROM {{rolling_monthly_scoring}} AS scores JOIN {{filled_cohorts}} AS cohorts USING (account_id)
