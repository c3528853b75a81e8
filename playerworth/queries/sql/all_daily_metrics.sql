-- The three tables of daily metrics side by side.
SELECT *
FROM {{daily_session_metrics}} AS sessions
FULL JOIN {{daily_match_metrics}} AS matches USING (account_id, real_date)
FULL JOIN {{daily_economy_metrics}} AS economy USING (account_id, real_date)
