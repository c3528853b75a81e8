-- The accounts of the test weeks, with the month of their week's Monday.
SELECT *,
       date_trunc('week', register_date)::DATE AS week_start,
       strftime(date_trunc('week', register_date), '%Y%m')::INTEGER AS model_month
FROM {{filled_cohorts}}
WHERE register_date BETWEEN DATE '2022-08-01' AND DATE '2023-01-15'
