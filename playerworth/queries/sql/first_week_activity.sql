-- Logins and minutes on each of a new account's first seven days.
SELECT account_id,
       coalesce(max(1) FILTER (event_name = 'login' AND life_day = 1), 0) AS login_day1,
       coalesce(max(1) FILTER (event_name = 'login' AND life_day = 2), 0) AS login_day2,
       coalesce(max(1) FILTER (event_name = 'login' AND life_day = 3), 0) AS login_day3,
       coalesce(max(1) FILTER (event_name = 'login' AND life_day = 4), 0) AS login_day4,
       coalesce(max(1) FILTER (event_name = 'login' AND life_day = 5), 0) AS login_day5,
       coalesce(max(1) FILTER (event_name = 'login' AND life_day = 6), 0) AS login_day6,
       coalesce(max(1) FILTER (event_name = 'login' AND life_day = 7), 0) AS login_day7,
       coalesce(sum(session_seconds) FILTER (life_day = 1), 0) / 60 AS online_time_day1,
       coalesce(sum(session_seconds) FILTER (life_day = 2), 0) / 60 AS online_time_day2,
       coalesce(sum(session_seconds) FILTER (life_day = 3), 0) / 60 AS online_time_day3,
       coalesce(sum(session_seconds) FILTER (life_day = 4), 0) / 60 AS online_time_day4,
       coalesce(sum(session_seconds) FILTER (life_day = 5), 0) / 60 AS online_time_day5,
       coalesce(sum(session_seconds) FILTER (life_day = 6), 0) / 60 AS online_time_day6,
       coalesce(sum(session_seconds) FILTER (life_day = 7), 0) / 60 AS online_time_day7
FROM {{first_week_events}}
GROUP BY account_id
