-- Ten violations with the highest search rate, with arrest rates, among violations with more than 100 stops.
WITH g AS (
  SELECT violation, COUNT(*) AS n, COUNT(*) FILTER (WHERE search_conducted) AS s,
         COUNT(*) FILTER (WHERE is_arrested) AS a
  FROM stop_log WHERE violation IS NOT NULL GROUP BY violation
)
SELECT violation, n AS total_stops, s AS total_searches, a AS total_arrests,
       CAST((20000 * s + n) // (2 * n) AS DOUBLE) / 100 AS search_rate_percentage,
       CAST((20000 * a + n) // (2 * n) AS DOUBLE) / 100 AS arrest_rate_percentage
FROM g WHERE n > 100
ORDER BY search_rate_percentage DESC, violation
LIMIT 10
