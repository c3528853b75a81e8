-- Every feature value as a row of its own, scaled by its month's training bounds.
-- Test values are rounded half to even on their shortest decimal form.
WITH cells AS (
    SELECT model_month, account_id, 'train' AS role,
           unnest(numeric_features) AS x, generate_subscripts(numeric_features, 1) AS slot
    FROM {{backtest_training_rows}}
    UNION ALL
    SELECT model_month, account_id, 'test',
           unnest([
               (CASE WHEN abs(x) % 0.00002 = 0.000005 THEN trunc(x, 5) ELSE round(x, 5) END)::DOUBLE
               FOR x IN numeric_features::VARCHAR[]::DECIMAL(38, 20)[]
           ]),
           generate_subscripts(numeric_features, 1)
    FROM {{backtest_test_rows}}
), bounds AS (
    SELECT model_month, slot, min(x) AS low, coalesce(nullif(max(x) - min(x), 0), 1) AS span
    FROM cells
    WHERE role = 'train'
    GROUP BY ALL
)
SELECT model_month, account_id, role, list((x - low) / span ORDER BY slot) AS numeric_features
FROM cells JOIN bounds USING (model_month, slot)
GROUP BY model_month, account_id, role
