-- Ten plates searched most often; null plate is a group; ties to the smaller plate, null first.
SELECT vehicle_number, COUNT(*) AS total_searches
FROM stop_log
WHERE search_conducted
GROUP BY vehicle_number
ORDER BY total_searches DESC, vehicle_number ASC NULLS FIRST
LIMIT 10
