-- Wins per account-day and mode.
SELECT account_id, real_date,
       nullif(count(*) FILTER (event_name = 'game_ranked_end'), 0) AS game_ranked_win_counts,
       nullif(count(*) FILTER (event_name = 'game_unranked_end'), 0) AS game_unranked_win_counts
FROM {{dated_events}}
WHERE event_name IN ('game_ranked_end', 'game_unranked_end') AND game_result = '勝利'
GROUP BY account_id, real_date
