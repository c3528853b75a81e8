-- Delays per game day of receipt.
SELECT CAST(received_time - INTERVAL 8 HOUR AS DATE) AS received_date,
       count(*) AS events,
       count(*) FILTER (event_time > received_time) AS from_the_future,
       count(*) FILTER (received_time > event_time + INTERVAL 2 HOUR) AS over_2_hours,
       count(*) FILTER (received_time > event_time + INTERVAL 24 HOUR) AS over_24_hours,
       count(*) FILTER (received_time > event_time + INTERVAL 72 HOUR) AS over_72_hours,
       count(DISTINCT real_date) FILTER (real_date < CAST(received_time - INTERVAL 8 HOUR AS DATE))
           AS days_reopened
FROM (SELECT *, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date FROM game_events)
WHERE event_time IS NOT NULL
GROUP BY received_date
