-- First-week ads per new account.
SELECT account_id,
       count(*) FILTER (event_name = 'iaa_end') AS iaa_count_7days,
       coalesce(sum(iaa_income) FILTER (event_name = 'iaa_end' AND NOT isnan(iaa_income)), 0) AS iaa_income_7days,
       coalesce(sum(iaa_click) FILTER (event_name = 'iaa_end'), 0) / 7 AS iaa_click_avg,
       min(life_day) FILTER (event_name = 'iaa_end') AS iaa_first_day
FROM {{first_week_events}}
GROUP BY account_id
