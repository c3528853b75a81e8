-- The metrics that add up across batches, for every account-day with any event.
SELECT account_id, real_date, online_time, first_hour, login_counts,
       game_ranked_counts, game_unranked_counts, quest, diamond_consume
FROM (SELECT DISTINCT account_id, real_date FROM {{dated_events}}) AS seen
LEFT JOIN {{all_daily_metrics}} AS days USING (account_id, real_date)
