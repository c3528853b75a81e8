-- First-week quests, talents and training per new account.
SELECT account_id,
       sum(quests)::BIGINT AS quest,
       sum(talents)::BIGINT AS talent_sum,
       max(talents) AS talent_max_count,
       max(level_training) AS level_training
FROM {{first_week_days}}
GROUP BY account_id
