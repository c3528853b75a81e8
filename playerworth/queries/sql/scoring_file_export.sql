-- The dated accounts as the newest production model sees them.
SELECT account_id, register_date_utc8, channel, first_player, country, numeric_features
FROM {{encoded_by_version}}
WHERE model_version = (SELECT model_version FROM {{production_model}})
