-- Every payment with all that its cohort had paid by the end of that day, against the cohort's bills.
WITH players AS (
    SELECT account_id, create_date, date_trunc('week', register_date_utc8)::DATE AS week_start,
           coalesce(channel, '0') AS channel
    FROM {{account_profiles}}
), bills AS (
    SELECT date_trunc('week', spend_date)::DATE AS week_start, coalesce(channel, '0') AS channel,
           sum(cost_amount) AS billed
    FROM (SELECT DISTINCT ON (cost_id) * FROM marketing_costs)
    GROUP BY 1, 2
), cohorts AS (
    SELECT week_start, channel, coalesce(size, 0) AS accounts, coalesce(billed, 0)::DECIMAL(22, 2) AS cost
    FROM (SELECT week_start, channel, count(*) AS size FROM players GROUP BY ALL)
    FULL JOIN bills USING (week_start, channel)
), payments AS (
    SELECT week_start, channel, real_date, paid,
           sum(paid) OVER (PARTITION BY week_start, channel ORDER BY real_date) AS earned
    FROM players JOIN {{dated_events}} AS events USING (account_id)
    WHERE paid IS NOT NULL AND real_date BETWEEN create_date AND create_date + 179 AND real_date < DATE '2023-08-01'
)
SELECT week_start, channel, accounts, cost,
       coalesce(sum(paid), 0)::DECIMAL(30, 6) AS revenue,
       min(real_date) FILTER (cost > 0 AND earned >= cost) AS break_even_date,
       (break_even_date - week_start)::INTEGER AS days_to_break_even,
       CASE WHEN cost <= 0 THEN 'no_cost'
            WHEN break_even_date IS NOT NULL THEN 'paid_back'
            WHEN DATE '2023-08-01' - (week_start + 6) >= 180 THEN 'missed'
            ELSE 'open' END AS status
FROM cohorts LEFT JOIN payments USING (week_start, channel)
WHERE week_start BETWEEN DATE '2023-01-02' AND DATE '2023-07-24'
GROUP BY week_start, channel, accounts, cost
