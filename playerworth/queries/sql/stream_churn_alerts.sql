-- The players known to be lost, with their minutes on the day before.
SELECT labels.account_id, date, create_days, online_time AS last_minutes
FROM {{churn_labels}} AS labels
JOIN {{daily_session_metrics}} AS days ON days.account_id = labels.account_id AND real_date = date - 1
WHERE lost = 1
