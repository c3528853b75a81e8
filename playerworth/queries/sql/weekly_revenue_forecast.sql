-- Forecast and outcome per week, with the median error of the mature weeks.
WITH weeks AS (
    SELECT week_start,
           count(*) AS accounts,
           sum(pred) AS pred_revenue,
           avg(pred) AS pred_ltv,
           sum(label) AS revenue_so_far,
           DATE '2023-07-20' - (week_start + 6) >= 180 AS mature,
           CASE WHEN mature THEN 100 * abs((revenue_so_far - pred_revenue) / nullif(revenue_so_far, 0)) END AS ape
    FROM {{scored_cohorts}}
    GROUP BY week_start
)
SELECT *, (SELECT median(ape) FROM weeks) AS median_ape FROM weeks
