-- Stops per exact violation, nulls dropped.
SELECT violation, COUNT(*) AS total_stops
FROM stop_log WHERE violation IS NOT NULL
GROUP BY violation
ORDER BY total_stops DESC, violation
