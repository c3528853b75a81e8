-- Revenue per player on either side of a change on 2023-06-01, with every 28-day window spelt out.
WITH accounts AS (
    SELECT create_date, coalesce(channel, '0') AS channel,
           coalesce(sum(paid) FILTER (real_date BETWEEN create_date AND create_date + 6), 0)::DOUBLE AS first_week,
           count(session_seconds) FILTER (real_date BETWEEN '2023-04-06' AND '2023-05-03') > 0 AS played_earlier,
           count(session_seconds) FILTER (real_date BETWEEN '2023-05-04' AND '2023-05-31') > 0 AS played_before,
           coalesce(sum(paid) FILTER (real_date BETWEEN '2023-05-04' AND '2023-05-31'), 0)::DOUBLE AS paid_before,
           coalesce(sum(paid) FILTER (real_date BETWEEN '2023-06-01' AND '2023-06-28'), 0)::DOUBLE AS paid_after
    FROM {{account_profiles}} AS profiles LEFT JOIN {{dated_events}} AS events USING (account_id)
    GROUP BY account_id, create_date, profiles.channel
), players AS (
    SELECT 'new' AS population, channel, false AS last_year,
           CASE WHEN create_date BETWEEN '2023-04-28' AND '2023-05-25' THEN first_week END AS x,
           CASE WHEN create_date BETWEEN '2023-06-01' AND '2023-06-28' THEN first_week END AS y
    FROM accounts
    UNION ALL
    SELECT 'new', channel, true,
           CASE WHEN register_date BETWEEN '2022-04-29' AND '2022-05-26' THEN first_week_paid END,
           CASE WHEN register_date BETWEEN '2022-06-02' AND '2022-06-29' THEN first_week_paid END
    FROM {{filled_cohorts}}
    UNION ALL
    SELECT 'established', channel, false,
           CASE WHEN create_date <= '2023-04-20' AND played_earlier THEN paid_before END,
           CASE WHEN create_date <= '2023-05-18' AND played_before THEN paid_after END
    FROM accounts
), sides AS (
    SELECT population, channel, last_year,
           count(x) AS n_x, count(y) AS n_y, avg(x) AS mean_x, avg(y) AS mean_y,
           var_samp(x) / count(x) + var_samp(y) / count(y)
               - coalesce(2 * covar_samp(x, y) * count(x + y) / count(x) / count(y), 0) AS variance
    FROM players
    WHERE x IS NOT NULL OR y IS NOT NULL
    GROUP BY population, last_year, ROLLUP (players.channel)
)
SELECT DATE '2023-06-01' AS change_date, observed.population, observed.channel IS NULL AS all_channels, observed.channel,
       observed.n_x AS players_before,
       observed.n_y AS players_after,
       observed.mean_x AS revenue_before,
       observed.mean_y AS revenue_after,
       season.mean_y - season.mean_x AS seasonal_change,
       sqrt(observed.variance + coalesce(season.variance, 0)) AS std_error,
       revenue_after - revenue_before - coalesce(seasonal_change, 0) AS effect,
       effect - 1.96 * std_error AS effect_low,
       effect + 1.96 * std_error AS effect_high,
       CASE WHEN least(players_before, players_after) < 30 THEN 'too_few_players'
            WHEN effect_low > 0 THEN 'raised'
            WHEN effect_high < 0 THEN 'lowered'
            ELSE 'no_clear_change' END AS verdict
FROM (SELECT * FROM sides WHERE NOT last_year) AS observed
LEFT JOIN (SELECT * FROM sides WHERE last_year AND variance IS NOT NULL) AS season
       ON season.population = observed.population AND season.channel IS NOT DISTINCT FROM observed.channel
