-- Per county: well-formed plates, plates fixed by trim/upper-case/hyphens, malformed plates and the placeholder.
WITH p AS (
  SELECT country_name, vehicle_number AS plate,
         regexp_replace(upper(trim(vehicle_number)), ' +', '-', 'g') AS cleaned
  FROM stop_log WHERE country_name IS NOT NULL AND vehicle_number IS NOT NULL
)
SELECT country_name,
       COUNT(*) AS plated_stops,
       COUNT(*) FILTER (WHERE plate = 'TEMP-0000') AS placeholder_stops,
       COUNT(*) FILTER (WHERE plate <> 'TEMP-0000' AND regexp_matches(plate, '^[A-Z]{2}-[0-9]{2}-[A-Z]{2}-[0-9]{4}$')) AS well_formed_stops,
       COUNT(*) FILTER (WHERE plate <> 'TEMP-0000' AND NOT regexp_matches(plate, '^[A-Z]{2}-[0-9]{2}-[A-Z]{2}-[0-9]{4}$')
                        AND regexp_matches(cleaned, '^[A-Z]{2}-[0-9]{2}-[A-Z]{2}-[0-9]{4}$')) AS fixable_stops,
       COUNT(*) FILTER (WHERE plate <> 'TEMP-0000' AND NOT regexp_matches(plate, '^[A-Z]{2}-[0-9]{2}-[A-Z]{2}-[0-9]{4}$')
                        AND NOT regexp_matches(cleaned, '^[A-Z]{2}-[0-9]{2}-[A-Z]{2}-[0-9]{4}$')) AS malformed_stops
FROM p GROUP BY country_name
ORDER BY country_name
