-- Trends of the level so far, on all seven days, and of the first login hour, on the days that have one.
WITH days AS (
    SELECT *, coalesce(max(level) OVER (PARTITION BY account_id ORDER BY life_day), 0) AS max_level
    FROM {{first_week_days}}
), steps AS (
    SELECT *,
           lag(max_level) OVER (PARTITION BY account_id ORDER BY life_day) AS level_before,
           lag(first_hour) OVER (PARTITION BY account_id, first_hour IS NULL ORDER BY life_day) AS hour_before
    FROM days
)
SELECT account_id,
       regr_slope(max_level, life_day) AS max_level_slope,
       count(*) FILTER (max_level > level_before)::INTEGER AS max_level_slope_count,
       CASE WHEN count(first_hour) < 2 THEN 0 ELSE regr_slope(first_hour, life_day) END AS first_online_slope,
       count(*) FILTER (first_hour > hour_before)::INTEGER AS first_online_slope_count
FROM steps
GROUP BY account_id
