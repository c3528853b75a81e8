-- Every weekly cohort on each life day that its Sunday registrants have reached.
WITH cohorts AS (
    SELECT date_trunc('week', create_date)::DATE AS week_start, count(*) AS accounts
    FROM {{account_profiles}}
    WHERE create_date >= DATE '2023-01-02'
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(generate_series(1, 180))::INTEGER AS life_day FROM cohorts
), outcomes AS (
    SELECT date_trunc('week', register_date)::DATE AS week_start, life_day,
           count(DISTINCT account_id) FILTER (event_name = 'login') AS logged_in,
           sum(paid) AS paid
    FROM {{life_events}}
    GROUP BY ALL
)
SELECT week_start, life_day, accounts,
       coalesce(logged_in, 0) AS active,
       coalesce(logged_in, 0) / accounts AS retention,
       coalesce(paid, 0)::DOUBLE AS revenue,
       coalesce(sum(paid) OVER so_far, 0)::DOUBLE AS cumulative_revenue,
       coalesce(sum(paid) OVER so_far, 0)::DOUBLE / accounts AS ltv
FROM grid LEFT JOIN outcomes USING (week_start, life_day)
WHERE week_start + 6 + life_day - 1 <= DATE '2023-07-31'
WINDOW so_far AS (PARTITION BY week_start ORDER BY life_day)
