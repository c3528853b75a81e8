-- Each start with the earliest of all later ends of its day.
WITH marks AS {{match_marks}}
SELECT account_id, mode, starts.event_time AS start_time, real_date,
       min(ends.event_time) AS end_time,
       (epoch_us(min(ends.event_time)) - epoch_us(starts.event_time)) // 1000000 AS game_time
FROM marks AS starts JOIN marks AS ends USING (account_id, mode, real_date)
WHERE starts.is_start AND NOT ends.is_start AND ends.event_time > starts.event_time
GROUP BY account_id, mode, starts.event_time, real_date
