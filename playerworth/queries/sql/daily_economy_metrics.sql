-- Talents, quests, rewarded ads and diamonds per account-day.
SELECT account_id, real_date,
       max(1) FILTER (event_name = 'development_talent') AS development_talent,
       nullif(count(*) FILTER (event_name = 'daily_quest'), 0) AS quest,
       max(iaa_daily_count) FILTER (event_name = 'iaa_end') AS iaa_daily_count,
       CAST(sum(diamond_consume_amount) FILTER (event_name = 'diamond_consume') AS BIGINT) AS diamond_consume
FROM {{dated_events}} AS events
WHERE event_name IN ('development_talent', 'daily_quest')
   OR (event_name = 'iaa_end' AND iaa_result = '成功' AND iaa_type = 'reward'
       AND events.iaa_daily_count IS NOT NULL)
   OR (event_name = 'diamond_consume' AND diamond_consume_amount > 0)
GROUP BY account_id, real_date
