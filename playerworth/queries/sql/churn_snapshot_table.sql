-- A dense grid of 21 days for every candidate of every date, filled, gathered and then filtered.
WITH days AS MATERIALIZED {{all_daily_metrics}},
dates AS (
    SELECT CAST(unnest(generate_series(DATE '2023-01-22', DATE '2023-07-26', INTERVAL 1 DAY)) AS DATE) AS date
), candidates AS (
    SELECT DISTINCT account_id, date
    FROM dates JOIN days ON real_date BETWEEN date - 21 AND date - 1
    WHERE online_time IS NOT NULL
), slots AS (
    SELECT *, date - 22 + CAST(slot AS INTEGER) AS real_date
    FROM (SELECT *, unnest(generate_series(1, 21)) AS slot FROM candidates)
), grid AS MATERIALIZED (
    SELECT *,
           max(game_ranked_next_time) OVER (PARTITION BY date, slot) AS longest_ranked,
           max(game_unranked_next_time) OVER (PARTITION BY date, slot) AS longest_unranked
    FROM slots LEFT JOIN days USING (account_id, real_date)
), by_day AS (
    SELECT account_id, date,
           list(coalesce(online_time, 0) ORDER BY slot) AS online_time,
           list(coalesce(game_ranked_time, 0) ORDER BY slot) AS game_ranked_time,
           list(coalesce(game_unranked_time, 0) ORDER BY slot) AS game_unranked_time,
           list(coalesce(game_ranked_counts, 0) ORDER BY slot) AS game_ranked_counts,
           list(coalesce(game_unranked_counts, 0) ORDER BY slot) AS game_unranked_counts,
           list(coalesce(quest, 0) ORDER BY slot) AS quest,
           list(coalesce(game_ranked_next_time, longest_ranked) ORDER BY slot) AS game_ranked_next_time,
           list(coalesce(game_unranked_next_time, longest_unranked) ORDER BY slot) AS game_unranked_next_time,
           list(first_hour ORDER BY slot) AS first_hour,
           list(level ORDER BY slot) AS level,
           list(level_training ORDER BY slot) AS level_training
    FROM grid
    GROUP BY account_id, date
), weeks AS (
    SELECT account_id, date, (slot - 1) // 7 AS week,
           sum(login_counts) AS logins,
           sum(development_talent) AS talents,
           sum(iaa_daily_count) AS ads,
           sum(diamond_consume) AS diamonds,
           count(*) FILTER (online_time > 0) AS days_played,
           sum(online_time) AS minutes_played,
           sum(game_ranked_next_time) AS ranked_gaps,
           sum(game_unranked_next_time) AS unranked_gaps
    FROM grid
    GROUP BY ALL
), by_week AS (
    SELECT account_id, date,
           list(CAST(coalesce(logins, 0) AS BIGINT) ORDER BY week) AS login_counts_week,
           list(CAST(coalesce(talents, 0) AS BIGINT) ORDER BY week) AS development_talent_week,
           list(CAST(coalesce(ads, 0) AS BIGINT) ORDER BY week) AS iaa_daily_count_week,
           list(CAST(coalesce(diamonds, 0) AS BIGINT) ORDER BY week) AS diamond_consume_week,
           list(days_played ORDER BY week) AS login_days_week,
           list(coalesce(minutes_played, 0) ORDER BY week) AS online_time_week,
           list(CAST(coalesce(ranked_gaps, 0) AS BIGINT) ORDER BY week) AS game_ranked_next_time_week,
           list(CAST(coalesce(unranked_gaps, 0) AS BIGINT) ORDER BY week) AS game_unranked_next_time_week
    FROM weeks
    GROUP BY account_id, date
)
SELECT account_id, date,
       CAST(date - create_date AS INTEGER) AS create_days,
       initial_channel,
       CASE WHEN EXISTS (
                SELECT 1 FROM days
                WHERE days.account_id = by_day.account_id AND days.online_time IS NOT NULL
                  AND days.real_date BETWEEN by_day.date + 1 AND by_day.date + 5
            ) THEN 0 ELSE 1 END AS lost,
       by_day.* EXCLUDE (account_id, date),
       by_week.* EXCLUDE (account_id, date)
FROM by_day JOIN by_week USING (account_id, date) JOIN {{account_profiles}} AS profiles USING (account_id)
WHERE date - create_date >= 14 AND by_day.online_time[21] > 0
