-- Arrest rate by day (hours 6-17) and night.
WITH g AS (
  SELECT CASE WHEN stop_time // 3600 BETWEEN 6 AND 17 THEN 'Day (6AM-5PM)' ELSE 'Night (6PM-5AM)' END AS time_of_day,
         COUNT(*) AS n, COUNT(*) FILTER (WHERE is_arrested) AS a
  FROM stop_log WHERE stop_time IS NOT NULL GROUP BY 1
)
SELECT time_of_day, n AS total_stops, a AS total_arrests,
       CAST((20000 * a + n) // (2 * n) AS DOUBLE) / 100 AS arrest_rate_percentage
FROM g
ORDER BY arrest_rate_percentage DESC, time_of_day
