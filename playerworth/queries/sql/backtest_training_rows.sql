-- Each backtest month with the accounts registered 10 to 7 months before it.
SELECT strftime(first_day, '%Y%m')::INTEGER AS model_month, cohorts.*
FROM generate_series(DATE '2022-08-01', DATE '2023-01-01', INTERVAL 1 MONTH) AS calendar(first_day)
JOIN {{filled_cohorts}} AS cohorts ON date_diff('month', register_date, first_day) BETWEEN 7 AND 10
