-- Ten race and gender pairs with the highest search rate among pairs with more than 100 stops.
WITH g AS (
  SELECT driver_race, driver_gender, COUNT(*) AS n, COUNT(*) FILTER (WHERE search_conducted) AS s
  FROM stop_log WHERE driver_race IS NOT NULL AND driver_gender IS NOT NULL
  GROUP BY driver_race, driver_gender
)
SELECT driver_race, driver_gender, n AS total_stops, s AS total_searches,
       CAST((20000 * s + n) // (2 * n) AS DOUBLE) / 100 AS search_rate_percentage
FROM g WHERE n > 100
ORDER BY search_rate_percentage DESC, driver_race, driver_gender
LIMIT 10
