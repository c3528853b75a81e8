-- Match starts and ends, and whether each was received within three days.
SELECT account_id, real_date, event_time,
       regexp_replace(event_name, '_(start|end)$', '') AS mode,
       ends_with(event_name, '_start') AS is_start,
       received_time BETWEEN event_time AND event_time + INTERVAL 72 HOUR AS timely
FROM {{dated_events}}
WHERE event_name IN ('game_ranked_start', 'game_ranked_end', 'game_unranked_start', 'game_unranked_end')
