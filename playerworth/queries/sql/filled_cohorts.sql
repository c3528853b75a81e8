-- The cohort table with missing numbers as 0 and missing categories as '0'.
SELECT account_id, register_date, register_date_utc8,
       coalesce(channel, '0') AS channel,
       coalesce(first_player, '0') AS first_player,
       coalesce(country, '0') AS country,
       [CASE WHEN NOT isnan(x) THEN x ELSE 0 END FOR x IN {{numeric_features}}] AS numeric_features,
       CASE WHEN NOT isnan(pay_amount_7days) THEN pay_amount_7days ELSE 0 END AS first_week_paid,
       CASE WHEN NOT isnan(revenue_180) THEN revenue_180 ELSE 0 END AS label
FROM game_info
