-- Gender and race groups per county with more than 10 stops; shares use the kept groups only.
WITH g AS (
  SELECT country_name, driver_gender, driver_race, SUM(driver_age) AS t, COUNT(driver_age) AS k, COUNT(*) AS n
  FROM stop_log
  WHERE country_name IS NOT NULL AND driver_gender IS NOT NULL AND driver_race IS NOT NULL
  GROUP BY 1, 2, 3
  HAVING COUNT(*) > 10
), w AS (SELECT *, SUM(n) OVER (PARTITION BY country_name) AS c FROM g)
SELECT country_name,
       CASE WHEN k > 0 THEN CAST((20 * t + k) // (2 * k) AS DOUBLE) / 10 END AS avg_driver_age,
       driver_gender, driver_race, n AS total_stops,
       CAST((20000 * n + c) // (2 * c) AS DOUBLE) / 100 AS percent_of_country
FROM w
ORDER BY country_name, total_stops DESC, driver_gender, driver_race
