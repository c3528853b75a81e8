-- All daily metrics, with the load that last touched each account-day.
WITH runs AS (
    SELECT account_id, real_date,
           CASE WHEN max(received_time) >= TIMESTAMP '2023-07-01 08:00:00' THEN 2 ELSE 1 END AS last_run
    FROM {{dated_events}}
    GROUP BY account_id, real_date
)
SELECT * FROM {{all_daily_metrics}} AS days JOIN runs USING (account_id, real_date)
