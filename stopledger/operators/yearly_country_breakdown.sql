-- Stops and arrests per county and year with running totals over the county's years.
WITH g AS (
  SELECT country_name, CAST(year(stop_date) AS INTEGER) AS year, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE is_arrested) AS a
  FROM stop_log WHERE stop_date IS NOT NULL AND country_name IS NOT NULL
  GROUP BY 1, 2
)
SELECT country_name, year, n AS total_stops, a AS total_arrests,
       CAST((20000 * a + n) // (2 * n) AS DOUBLE) / 100 AS arrest_rate_percentage,
       CAST(SUM(n) OVER (PARTITION BY country_name ORDER BY year) AS BIGINT) AS cumulative_stops,
       CAST(SUM(a) OVER (PARTITION BY country_name ORDER BY year) AS BIGINT) AS cumulative_arrests
FROM g
ORDER BY country_name, year
