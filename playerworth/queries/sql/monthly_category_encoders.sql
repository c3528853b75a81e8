-- The mean label of every category in each month's training rows, smoothed for countries.
WITH training AS (
    SELECT model_month, channel, first_player, country, label,
           avg(label) OVER (PARTITION BY model_month) AS prior_mean
    FROM {{backtest_training_rows}}
)
SELECT model_month, feature, category,
       count(*) AS accounts,
       CASE WHEN feature = 'country' THEN (sum(label) + 10 * prior_mean) / (count(*) + 10)
            ELSE avg(label) END AS encoded,
       prior_mean
FROM training UNPIVOT (category FOR feature IN (channel, first_player, country))
GROUP BY model_month, feature, category, prior_mean
