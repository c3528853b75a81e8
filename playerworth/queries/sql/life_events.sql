-- The events of real accounts from their day of registration on, which is life day 1.
SELECT events.*, create_date AS register_date, CAST(real_date - create_date + 1 AS INTEGER) AS life_day
FROM {{dated_events}} AS events JOIN {{account_profiles}} AS profiles USING (account_id)
WHERE real_date >= create_date
