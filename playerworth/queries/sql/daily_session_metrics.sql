-- Sessions, logins and levels per account-day.
SELECT account_id, real_date,
       sum(session_seconds) / 60 AS online_time,
       CAST(min(game_hour) FILTER (event_name = 'login' AND game_hour >= 5) AS INTEGER) AS first_hour,
       max(1) FILTER (event_name = 'login') AS login_counts,
       max(level) FILTER (event_name = 'logout') AS level,
       max(level_training) FILTER (event_name = 'logout') AS level_training
FROM {{dated_events}}
WHERE event_name IN ('login', 'logout')
GROUP BY account_id, real_date
