-- First-week matches per new account.
WITH battles AS (
    SELECT *, CASE WHEN game_result = '勝利' THEN 1 ELSE 0 END AS won, CASE WHEN is_real THEN 1 ELSE 0 END AS human
    FROM {{life_events}}
    WHERE life_day <= 7 AND event_name IN ('game_ranked_end', 'game_unranked_end')
)
SELECT account_id,
       count(won) AS battle,
       count(*) FILTER (is_real) AS battle_real_count,
       avg(human) AS battle_real,
       avg(won) AS battle_win_ratio,
       avg(won) FILTER (is_real) AS battle_real_win_ratio,
       avg(power_diff) AS battle_power_diff,
       avg(power_diff) FILTER (is_real) AS battle_real_power_diff,
       avg(ping) AS battle_ping,
       max(rank_class) AS battle_rank_class
FROM {{new_accounts}} AS accounts LEFT JOIN battles USING (account_id)
GROUP BY account_id
