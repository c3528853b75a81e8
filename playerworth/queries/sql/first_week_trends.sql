-- Regression slopes over the seven dense days, and each day against the one before.
WITH days AS {{first_week_days}}
SELECT today.account_id,
       regr_slope(today.seconds_played / 60, today.life_day) AS online_time_slope,
       count(*) FILTER (today.seconds_played > yesterday.seconds_played)::INTEGER AS online_time_slope_count,
       regr_slope(today.battles, today.life_day) AS battle_slope,
       count(*) FILTER (today.battles > yesterday.battles)::INTEGER AS battle_slope_count,
       regr_slope(today.quests, today.life_day) AS quest_slope,
       count(*) FILTER (today.quests > yesterday.quests)::INTEGER AS quest_slope_count,
       regr_slope(today.clicks, today.life_day) AS iaa_click_slope,
       count(*) FILTER (today.clicks > yesterday.clicks)::INTEGER AS iaa_click_slope_count,
       regr_slope(today.diamonds, today.life_day) AS diamond_consume_slope,
       count(*) FILTER (today.diamonds > yesterday.diamonds)::INTEGER AS diamond_consume_slope_count,
       regr_slope(today.sapphires, today.life_day) AS sapphire_consume_slope,
       count(*) FILTER (today.sapphires > yesterday.sapphires)::INTEGER AS sapphire_consume_slope_count
FROM days AS today
LEFT JOIN days AS yesterday
       ON yesterday.account_id = today.account_id AND yesterday.life_day = today.life_day - 1
GROUP BY today.account_id
