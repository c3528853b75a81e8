-- Events and accounts by validation status, game day and name.
SELECT CASE WHEN account_id IS NULL THEN 'no_account'
            WHEN event_time IS NULL THEN 'no_time'
            WHEN event_name IS NULL THEN 'no_name'
            ELSE 'ok' END AS status,
       CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date,
       event_name,
       count(*) AS events,
       count(DISTINCT account_id) AS accounts
FROM game_events
GROUP BY ALL
