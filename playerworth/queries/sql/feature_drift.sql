-- Each later month's feature means, joined to those of the training window.
WITH cells AS (
    SELECT register_date_utc8 AS signed_up, unnest({{feature_names}}[4:]) AS feature, unnest(numeric_features) AS x
    FROM {{filled_cohorts}}
), trained AS (
    SELECT feature, avg(x) AS train_mean, stddev_pop(x) AS spread
    FROM cells
    WHERE signed_up BETWEEN DATE '2022-09-01' AND DATE '2022-12-31'
    GROUP BY feature
)
SELECT strftime(signed_up, '%Y%m')::INTEGER AS register_month, feature,
       count(*) AS accounts,
       avg(x) AS mean,
       train_mean,
       (avg(x) - train_mean) / nullif(spread, 0) AS shift
FROM cells LEFT JOIN trained USING (feature)
WHERE signed_up > DATE '2022-12-31'
GROUP BY register_month, feature, train_mean, spread
