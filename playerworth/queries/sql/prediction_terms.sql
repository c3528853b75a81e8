-- One row per account and term of the model that serves its registration month.
WITH served AS (
    SELECT *
    FROM {{encoded_by_version}}
    WHERE pred_month <= year(register_date_utc8) * 100 + month(register_date_utc8)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY pred_month DESC, model_version DESC) = 1
), cells AS (
    SELECT account_id, register_date_utc8, model_version,
           unnest({{feature_names}}) AS feature,
           unnest([channel, first_player, country] || numeric_features) AS x
    FROM served
)
SELECT account_id, register_date_utc8, model_version, feature, x * coefficient AS amount
FROM cells JOIN model_weights USING (model_version, feature)
UNION ALL
SELECT account_id, register_date_utc8, model_version, '(intercept)', intercept FROM served
