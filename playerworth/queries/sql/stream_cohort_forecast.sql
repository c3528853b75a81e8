-- First-week payments per weekly cohort, times the ratio of the cohorts 10 to 7 months before.
WITH weeks AS (
    SELECT date_trunc('week', register_date)::DATE AS week_start,
           count(DISTINCT account_id) AS payers,
           sum(paid)::DOUBLE AS pay_amount_7days
    FROM {{life_events}}
    WHERE paid IS NOT NULL AND life_day <= 7 AND register_date >= DATE '2023-01-02'
    GROUP BY ALL
)
SELECT week_start, payers, pay_amount_7days,
       sum(label) / nullif(sum(first_week_paid), 0) AS ratio,
       pay_amount_7days * ratio AS forecast_revenue
FROM weeks
LEFT JOIN {{filled_cohorts}} AS cohorts ON date_diff('month', register_date, week_start) BETWEEN 7 AND 10
GROUP BY week_start, payers, pay_amount_7days
