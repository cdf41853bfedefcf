-- Five violations with the highest arrest rate among violations with more than 50 stops.
WITH g AS (
  SELECT violation, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_arrested) AS a
  FROM stop_log WHERE violation IS NOT NULL GROUP BY violation
)
SELECT violation, n AS total_stops, a AS total_arrests,
       CAST((20000 * a + n) // (2 * n) AS DOUBLE) / 100 AS arrest_rate_percentage
FROM g WHERE n > 50
ORDER BY arrest_rate_percentage DESC, violation
LIMIT 5
