-- The stored cohort table with its numeric features as one list.
SELECT account_id, register_date, register_date_utc8, channel, first_player, country,
       {{numeric_features}} AS numeric_features,
       revenue_60, revenue_90, revenue_120, revenue_180
FROM game_info
