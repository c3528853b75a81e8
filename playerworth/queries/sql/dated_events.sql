-- Events with a player and a time, with their game day and, for a valid session, its capped length.
SELECT *,
       CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date,
       hour(event_time - INTERVAL 8 HOUR) AS game_hour,
       CASE WHEN event_name = 'logout' AND online_time >= 0 AND NOT isnan(online_time)
            THEN least(online_time, 10800) END AS session_seconds,
       CASE WHEN event_name = 'payment' AND pay_amount > 0 THEN pay_amount END AS paid
FROM game_events
WHERE account_id IS NOT NULL AND event_time IS NOT NULL
