-- The accounts whose whole first week is in the event log.
SELECT account_id, create_date AS register_date, register_date_utc8, channel, first_player, country
FROM {{account_profiles}}
WHERE create_date BETWEEN DATE '2023-01-01' AND DATE '2023-07-24'
