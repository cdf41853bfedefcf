-- Ten exact ages with the highest exact-rounded arrest rate among ages with more than 50 stops.
WITH g AS (
  SELECT driver_age, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_arrested) AS a
  FROM stop_log WHERE driver_age > 0 GROUP BY driver_age
)
SELECT driver_age, n AS total_stops, a AS total_arrests,
       CAST((20000 * a + n) // (2 * n) AS DOUBLE) / 100 AS arrest_rate_percentage
FROM g WHERE n > 50
ORDER BY arrest_rate_percentage DESC, driver_age ASC
LIMIT 10
