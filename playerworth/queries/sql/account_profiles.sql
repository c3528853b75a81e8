-- The latest export row of each real account.
SELECT account_id,
       CAST(coalesce(create_role_time, register_time) - INTERVAL 8 HOUR AS DATE) AS create_date,
       CAST(coalesce(create_role_time, register_time) AS DATE) AS register_date_utc8,
       CASE WHEN users.initial_channel = 'apple' THEN 1 ELSE 0 END AS initial_channel,
       users.initial_channel AS channel,
       country,
       first_player
FROM game_users AS users
WHERE regexp_full_match(account_id, '[0-9.]+')
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY row_order DESC) = 1
