-- Each test week joined to its own training rows.
WITH weeks AS (
    SELECT week_start,
           (date_trunc('month', week_start) - INTERVAL 10 MONTH)::DATE AS train_start,
           (date_trunc('month', week_start) - INTERVAL 6 MONTH)::DATE - 1 AS train_end,
           count(*) AS test_rows,
           sum(label) AS revenue,
           sum(first_week_paid) AS paid
    FROM {{backtest_test_rows}}
    GROUP BY week_start
)
SELECT week_start, train_start, train_end,
       count(account_id) AS train_rows,
       test_rows,
       revenue AS true_test_revenue,
       revenue / test_rows AS true_test_ltv,
       paid * sum(label) / nullif(sum(first_week_paid), 0) AS control_test_revenue,
       control_test_revenue / test_rows AS control_test_ltv,
       100 * abs((true_test_ltv - control_test_ltv) / nullif(true_test_ltv, 0)) AS control_ape
FROM weeks LEFT JOIN {{filled_cohorts}} AS cohorts ON register_date BETWEEN train_start AND train_end
GROUP BY week_start, train_start, train_end, test_rows, revenue, paid
