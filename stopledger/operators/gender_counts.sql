-- Stops per exact gender with its share of the stops that have a gender.
WITH g AS (SELECT driver_gender, COUNT(*) AS n FROM stop_log WHERE driver_gender IS NOT NULL GROUP BY 1),
     w AS (SELECT *, SUM(n) OVER () AS t FROM g)
SELECT driver_gender, n AS total_stops, CAST((20000 * n + t) // (2 * t) AS DOUBLE) / 100 AS share_percentage
FROM w
ORDER BY total_stops DESC, driver_gender
