-- Stops per county and gender (null gender is a group) with the share of the county's stops.
WITH g AS (
  SELECT country_name, driver_gender, COUNT(*) AS n
  FROM stop_log WHERE country_name IS NOT NULL GROUP BY country_name, driver_gender
), t AS (SELECT *, SUM(n) OVER (PARTITION BY country_name) AS c FROM g)
SELECT country_name, driver_gender, n AS total_stops,
       CAST((20000 * n + c) // (2 * c) AS DOUBLE) / 100 AS percentage_of_stops
FROM t
ORDER BY country_name, total_stops DESC, driver_gender ASC NULLS FIRST
