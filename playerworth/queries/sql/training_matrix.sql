-- The training window with each category replaced by its mean label, smoothed for countries.
SELECT account_id,
       round(avg(label) OVER (PARTITION BY cohorts.channel), 5) AS channel,
       round(avg(label) OVER (PARTITION BY cohorts.first_player), 5) AS first_player,
       round((sum(label) OVER nation + 10 * avg(label) OVER ()) / (count(*) OVER nation + 10), 5) AS country,
       numeric_features,
       label
FROM {{filled_cohorts}} AS cohorts
WHERE register_date_utc8 BETWEEN DATE '2022-09-01' AND DATE '2022-12-31'
WINDOW nation AS (PARTITION BY cohorts.country)
