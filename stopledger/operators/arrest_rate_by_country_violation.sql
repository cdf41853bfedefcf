-- Twenty county and violation pairs with the highest arrest rate among pairs with more than 50 stops.
WITH g AS (
  SELECT country_name, violation, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_arrested) AS a
  FROM stop_log WHERE country_name IS NOT NULL AND violation IS NOT NULL
  GROUP BY country_name, violation
)
SELECT country_name, violation, n AS total_stops, a AS total_arrests,
       CAST((20000 * a + n) // (2 * n) AS DOUBLE) / 100 AS arrest_rate_percentage
FROM g WHERE n > 50
ORDER BY arrest_rate_percentage DESC, total_arrests DESC, country_name, violation
LIMIT 20
