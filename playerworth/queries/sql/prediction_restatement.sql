-- All predictions before the merge against all predictions after it.
WITH merged AS (
    SELECT * FROM {{cohort_upsert}}
), served AS (
    SELECT merged.*, model_version, intercept, prior_mean
    FROM merged JOIN model_versions
      ON stage = 'Production' AND pred_month <= year(register_date_utc8) * 100 + month(register_date_utc8)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY pred_month DESC, model_version DESC) = 1
), cells AS (
    SELECT account_id, register_date_utc8, model_version, intercept, prior_mean,
           unnest({{feature_names}}) AS feature,
           unnest([coalesce(x, '0') FOR x IN [channel, first_player, country]]) AS category,
           unnest([NULL, NULL, NULL] || [CASE WHEN NOT isnan(x) THEN x ELSE 0 END FOR x IN numeric_features]) AS number
    FROM served
), later AS (
    SELECT account_id, register_date_utc8, model_version,
           intercept + coalesce(sum(coalesce(number, encoded, prior_mean) * coefficient), 0) AS pred
    FROM cells
    LEFT JOIN model_encodings USING (model_version, feature, category)
    LEFT JOIN model_weights USING (model_version, feature)
    GROUP BY account_id, register_date_utc8, model_version, intercept
)
SELECT account_id || '_' || epoch_ms(register_date_utc8 + INTERVAL 14 HOUR) AS event_id, account_id,
       epoch_ms(register_date_utc8 + INTERVAL 14 HOUR) AS ts_replace, model_version,
       CASE WHEN earlier.pred IS NULL THEN 'insert' WHEN later.pred IS NULL THEN 'stale' ELSE 'update' END AS action,
       earlier.pred AS old_pred, later.pred
FROM {{rolling_monthly_scoring}} AS earlier FULL JOIN later USING (account_id, register_date_utc8, model_version)
WHERE coalesce(abs(later.pred - earlier.pred) > 0.000001, true)
  AND account_id NOT IN (SELECT account_id FROM merged WHERE list_bool_or([isinf(x) FOR x IN numeric_features]))
