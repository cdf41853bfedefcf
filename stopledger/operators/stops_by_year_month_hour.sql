-- Stops per year, month and hour of day.
SELECT CAST(year(stop_date) AS INTEGER) AS year, CAST(month(stop_date) AS INTEGER) AS month,
       CAST(stop_time // 3600 AS INTEGER) AS hour_of_day, COUNT(*) AS total_stops
FROM stop_log WHERE stop_date IS NOT NULL AND stop_time IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
