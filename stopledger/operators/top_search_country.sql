-- The county with the most searched stops.
SELECT country_name, COUNT(*) AS total_stops, COUNT(*) FILTER (WHERE search_conducted) AS total_searches
FROM stop_log WHERE country_name IS NOT NULL
GROUP BY country_name
ORDER BY total_searches DESC, country_name
LIMIT 1
