-- Each new account with its first-week events, or with one row of nulls if it has none.
SELECT account_id, events.* EXCLUDE (account_id)
FROM {{new_accounts}} AS accounts
LEFT JOIN (SELECT * FROM {{life_events}} WHERE life_day <= 7) AS events USING (account_id)
