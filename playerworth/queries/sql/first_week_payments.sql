-- First-week payments per new account.
SELECT account_id,
       count(paid) AS pay_count_7days,
       CAST(coalesce(sum(paid), 0) AS DOUBLE) AS pay_amount_7days,
       avg(paid) AS pay_amount_avg,
       CAST(first(paid ORDER BY event_time, paid) FILTER (paid IS NOT NULL) AS DOUBLE) AS first_pay_amount,
       min(life_day) FILTER (paid IS NOT NULL) AS first_pay_day
FROM {{first_week_events}}
GROUP BY account_id
