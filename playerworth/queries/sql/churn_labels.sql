-- Established players on the day after each day played, and whether they came back.
WITH sessions AS (
    SELECT * FROM {{dated_events}} WHERE session_seconds IS NOT NULL AND real_date <= DATE '2023-07-31'
), assessed AS (
    SELECT DISTINCT account_id, real_date + 1 AS date, CAST(real_date + 1 - create_date AS INTEGER) AS create_days
    FROM sessions JOIN {{account_profiles}} AS profiles USING (account_id)
    WHERE session_seconds > 0
)
SELECT *,
       CASE WHEN EXISTS (
                SELECT 1 FROM sessions
                WHERE sessions.account_id = assessed.account_id AND real_date BETWEEN date + 1 AND date + 5
            ) THEN 0
            WHEN date + 5 <= DATE '2023-07-31' THEN 1 END AS lost
FROM assessed
WHERE create_days >= 14
