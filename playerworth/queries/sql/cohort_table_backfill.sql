-- All first-week features and labels of the new accounts, joined family by family.
SELECT account_id, register_date, register_date_utc8, channel, first_player, country,
       {{numeric_features}} AS numeric_features,
       revenue_60, revenue_90, revenue_120, revenue_180
FROM (SELECT *, dayofmonth(register_date) AS day FROM {{new_accounts}}) AS accounts
JOIN {{revenue_horizons}} AS revenue USING (account_id, register_date)
JOIN {{first_week_payments}} AS payments USING (account_id)
JOIN {{first_week_ads}} AS ads USING (account_id)
JOIN {{first_week_activity}} AS activity USING (account_id)
JOIN {{first_week_trends}} AS trends USING (account_id)
JOIN {{first_week_level_and_hour_trends}} AS other_trends USING (account_id)
JOIN {{first_week_battles}} AS battles USING (account_id)
JOIN {{first_week_currency}} AS currency USING (account_id)
JOIN {{first_week_progress}} AS progress USING (account_id)
