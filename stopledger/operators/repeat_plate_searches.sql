-- Searches of a plate with another post's search of it within 30 days.
WITH kept AS (
  SELECT * FROM stop_log QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY loaded_at) = 1
), s AS (
  SELECT * FROM kept
  WHERE search_conducted AND vehicle_number <> 'TEMP-0000' AND country_name IS NOT NULL AND stop_date IS NOT NULL
)
SELECT vehicle_number, stop_date, country_name, COUNT(*) AS searches
FROM s
WHERE EXISTS (SELECT 1 FROM s o WHERE o.vehicle_number = s.vehicle_number AND o.country_name <> s.country_name
                AND o.stop_date - s.stop_date BETWEEN -30 AND 30)
GROUP BY vehicle_number, stop_date, country_name
