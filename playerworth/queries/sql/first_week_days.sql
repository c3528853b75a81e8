-- Exactly seven rows per new account, idle days included.
WITH grid AS (SELECT account_id, unnest(generate_series(1, 7)) AS life_day FROM {{new_accounts}})
SELECT account_id, life_day,
       coalesce(sum(session_seconds), 0) AS seconds_played,
       count(*) FILTER (event_name IN ('game_ranked_end', 'game_unranked_end')) AS battles,
       count(*) FILTER (event_name = 'daily_quest') AS quests,
       count(*) FILTER (event_name = 'development_talent') AS talents,
       coalesce(sum(iaa_click) FILTER (event_name = 'iaa_end'), 0) AS clicks,
       coalesce(sum(greatest(diamond_consume_amount, 0)) FILTER (event_name = 'diamond_consume'), 0) AS diamonds,
       coalesce(sum(greatest(sapphire_consume_amount, 0)) FILTER (event_name = 'sapphire_consume'), 0)
           AS sapphires,
       max(level) FILTER (event_name = 'logout') AS level,
       max(level_training) FILTER (event_name = 'logout') AS level_training,
       min(game_hour) FILTER (event_name = 'login' AND game_hour >= 5) AS first_hour
FROM grid LEFT JOIN {{life_events}} AS events USING (account_id, life_day)
GROUP BY account_id, life_day
