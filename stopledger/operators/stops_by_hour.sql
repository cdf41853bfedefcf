-- Stops per hour of the day.
SELECT CAST(stop_time // 3600 AS INTEGER) AS hour_of_day, COUNT(*) AS total_stops
FROM stop_log WHERE stop_time IS NOT NULL
GROUP BY 1
ORDER BY total_stops DESC, hour_of_day
