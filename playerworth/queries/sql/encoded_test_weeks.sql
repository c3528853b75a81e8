-- Each test account's three categories, looked up one at a time.
WITH encoders AS {{monthly_category_encoders}},
priors AS (SELECT model_month, any_value(prior_mean) AS fallback FROM encoders GROUP BY model_month),
wanted AS (
    SELECT *
    FROM (SELECT account_id, week_start, model_month, channel, first_player, country FROM {{backtest_test_rows}})
    UNPIVOT (category FOR feature IN (channel, first_player, country))
)
SELECT account_id, week_start, model_month,
       max(coalesce(encoded, fallback)) FILTER (feature = 'channel') AS channel,
       max(coalesce(encoded, fallback)) FILTER (feature = 'first_player') AS first_player,
       max(coalesce(encoded, fallback)) FILTER (feature = 'country') AS country,
       count(*) FILTER (encoded IS NULL)::INTEGER AS unseen
FROM wanted LEFT JOIN encoders USING (model_month, feature, category) LEFT JOIN priors USING (model_month)
GROUP BY account_id, week_start, model_month
