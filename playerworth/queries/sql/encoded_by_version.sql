-- Every dated account once per production version, with that version's encodings.
SELECT account_id, register_date_utc8, versions.model_version, pred_month, intercept,
       coalesce(channels.encoded, prior_mean) AS channel,
       coalesce(players.encoded, prior_mean) AS first_player,
       coalesce(countries.encoded, prior_mean) AS country,
       numeric_features
FROM {{filled_cohorts}} AS cohorts
JOIN model_versions AS versions ON stage = 'Production'
LEFT JOIN model_encodings AS channels ON channels.model_version = versions.model_version
      AND channels.feature = 'channel' AND channels.category = cohorts.channel
LEFT JOIN model_encodings AS players ON players.model_version = versions.model_version
      AND players.feature = 'first_player' AND players.category = cohorts.first_player
LEFT JOIN model_encodings AS countries ON countries.model_version = versions.model_version
      AND countries.feature = 'country' AND countries.category = cohorts.country
WHERE register_date_utc8 IS NOT NULL
