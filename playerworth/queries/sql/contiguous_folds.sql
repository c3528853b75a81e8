-- Each month's training accounts in id order, in ten tiles.
SELECT model_month, account_id, row_number() OVER by_id AS position, (ntile(10) OVER by_id - 1)::INTEGER AS fold
FROM {{backtest_training_rows}}
WINDOW by_id AS (PARTITION BY model_month ORDER BY account_id)
