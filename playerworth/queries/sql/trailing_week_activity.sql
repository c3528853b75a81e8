-- Each date joined to the account-days of the three weeks before it.
WITH dates AS (
    SELECT CAST(unnest(generate_series(DATE '2023-01-22', DATE '2023-08-01', INTERVAL 1 DAY)) AS DATE) AS date
), history AS (
    SELECT *, 3 - (date - real_date - 1) // 7 AS week
    FROM dates JOIN {{daily_session_metrics}} AS days ON real_date BETWEEN date - 21 AND date - 1
)
SELECT account_id, date,
       coalesce(sum(online_time) FILTER (week = 1), 0) AS online_time_week_1,
       coalesce(sum(online_time) FILTER (week = 2), 0) AS online_time_week_2,
       coalesce(sum(online_time) FILTER (week = 3), 0) AS online_time_week_3,
       count(*) FILTER (week = 1 AND online_time > 0) AS login_days_week_1,
       count(*) FILTER (week = 2 AND online_time > 0) AS login_days_week_2,
       count(*) FILTER (week = 3 AND online_time > 0) AS login_days_week_3,
       count(login_counts) FILTER (week = 1) AS login_counts_week_1,
       count(login_counts) FILTER (week = 2) AS login_counts_week_2,
       count(login_counts) FILTER (week = 3) AS login_counts_week_3
FROM history
GROUP BY account_id, date
HAVING count(online_time) > 0
