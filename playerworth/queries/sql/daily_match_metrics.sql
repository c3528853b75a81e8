-- Match seconds, gap seconds and finished matches per account-day and mode.
WITH pieces AS (
    SELECT account_id, real_date, mode, CASE WHEN NOT is_start THEN 1 END AS finished FROM {{match_marks}}
    UNION ALL BY NAME
    SELECT account_id, real_date, mode, game_time FROM {{match_durations}}
    UNION ALL BY NAME
    SELECT account_id, real_date, mode, game_next_time FROM {{match_gaps}}
)
SELECT account_id, real_date,
       CAST(sum(game_time) FILTER (mode = 'game_ranked') AS BIGINT) AS game_ranked_time,
       CAST(sum(game_time) FILTER (mode = 'game_unranked') AS BIGINT) AS game_unranked_time,
       CAST(sum(game_next_time) FILTER (mode = 'game_ranked') AS BIGINT) AS game_ranked_next_time,
       CAST(sum(game_next_time) FILTER (mode = 'game_unranked') AS BIGINT) AS game_unranked_next_time,
       CAST(sum(finished) FILTER (mode = 'game_ranked') AS BIGINT) AS game_ranked_counts,
       CAST(sum(finished) FILTER (mode = 'game_unranked') AS BIGINT) AS game_unranked_counts
FROM pieces
GROUP BY account_id, real_date
