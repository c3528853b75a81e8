-- The hundred highest predictions of each week.
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY round(pred, 6) DESC, account_id))::INTEGER AS position,
       account_id,
       pred,
       first_week_paid AS pay_amount_7days,
       pred - first_week_paid AS expected_further
FROM {{scored_cohorts}}
QUALIFY position <= 100
