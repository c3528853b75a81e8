-- Forecast revenue and bills per week and channel, outer-joined.
WITH revenue AS (
    SELECT week_start, channel, count(*) AS players, sum(pred) AS forecast FROM {{scored_cohorts}} GROUP BY ALL
), bills AS (
    SELECT date_trunc('week', spend_date)::DATE AS week_start, coalesce(channel, '0') AS channel,
           sum(cost_amount) AS billed
    FROM (SELECT DISTINCT ON (cost_id) * FROM marketing_costs)
    GROUP BY 1, 2
)
SELECT week_start, channel,
       coalesce(players, 0) AS accounts,
       coalesce(forecast, 0) AS pred_revenue,
       coalesce(billed, 0)::DECIMAL(22, 2) AS cost,
       cost::DOUBLE / players AS cost_per_account,
       CASE WHEN cost > 0 THEN pred_revenue / cost::DOUBLE END AS payback_ratio,
       payback_ratio >= 1 AS pays_back
FROM revenue FULL JOIN bills USING (week_start, channel)
WHERE week_start >= DATE '2022-08-01'
