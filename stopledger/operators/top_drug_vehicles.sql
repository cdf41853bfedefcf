-- Ten plates with the most drug-related stops; null plate is a group; ties to the smaller plate, null first.
SELECT vehicle_number, COUNT(*) AS total_drug_related_stops
FROM stop_log
WHERE drugs_related_stop
GROUP BY vehicle_number
ORDER BY total_drug_related_stops DESC, vehicle_number ASC NULLS FIRST
LIMIT 10
