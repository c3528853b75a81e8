-- Each start with the earliest of all later starts of its day.
WITH starts AS (SELECT * FROM {{match_marks}} WHERE is_start)
SELECT account_id, mode, starts.event_time AS start_time, real_date,
       min(later.event_time) AS next_start_time,
       (epoch_us(min(later.event_time)) - epoch_us(starts.event_time)) // 1000000 AS game_next_time
FROM starts JOIN starts AS later USING (account_id, mode, real_date)
WHERE later.event_time > starts.event_time
GROUP BY account_id, mode, starts.event_time, real_date
