-- Known churn labels per date and channel flag, with the players' payments of the 21 days before.
WITH payments AS (SELECT * FROM {{dated_events}} WHERE paid IS NOT NULL),
players AS (
    SELECT labels.account_id, date, lost, coalesce(sum(paid), 0) AS paid
    FROM {{churn_labels}} AS labels
    LEFT JOIN payments ON payments.account_id = labels.account_id AND real_date BETWEEN date - 21 AND date - 1
    WHERE lost IS NOT NULL
    GROUP BY ALL
)
SELECT date, initial_channel,
       count(*) AS players,
       count(*) FILTER (lost = 1) AS lost_players,
       count(*) FILTER (lost = 1) / count(*) AS churn_rate,
       CAST(sum(paid) AS DOUBLE) AS recent_revenue,
       CAST(sum(paid * lost) AS DOUBLE) AS lost_revenue
FROM players JOIN {{account_profiles}} AS profiles USING (account_id)
GROUP BY date, initial_channel
