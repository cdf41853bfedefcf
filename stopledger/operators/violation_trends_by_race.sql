-- Per race and violation: stops, mean age (half up, 1 place) and share of the race's stops.
WITH g AS (
  SELECT driver_race, violation, SUM(driver_age) AS t, COUNT(*) AS n
  FROM stop_log
  WHERE driver_age IS NOT NULL AND violation IS NOT NULL AND driver_race IS NOT NULL
  GROUP BY driver_race, violation
), w AS (SELECT *, SUM(n) OVER (PARTITION BY driver_race) AS r FROM g)
SELECT driver_race, violation,
       CAST((20 * t + n) // (2 * n) AS DOUBLE) / 10 AS avg_driver_age,
       n AS total_stops,
       CAST((20000 * n + r) // (2 * r) AS DOUBLE) / 100 AS percent_of_race
FROM w
ORDER BY driver_race, total_stops DESC, violation
