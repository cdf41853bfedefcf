-- The ledger with every value in the most frequent spelling among those equal but for case and accents.
WITH v AS (
  UNPIVOT (SELECT country_name, driver_gender, driver_race, violation, stop_outcome, stop_duration, vehicle_number FROM stop_log)
  ON COLUMNS(*) INTO NAME col VALUE raw
), n AS (
  SELECT col, trim(raw) AS spelling, COUNT(*) AS n,
         lower(strip_accents(CASE WHEN col = 'vehicle_number' THEN replace(trim(raw), ' ', '-') ELSE trim(raw) END)) AS k
  FROM v WHERE trim(raw) <> '' GROUP BY ALL
), m AS (
  SELECT col, spelling, first_value(spelling) OVER (PARTITION BY col, k ORDER BY n DESC, spelling) AS best FROM n
)
SELECT stop_id, stop_date, stop_time, c.best AS country_name, g.best AS driver_gender, driver_age_raw, driver_age, r.best AS driver_race,
       violation_raw, v.best AS violation, search_conducted, search_type, o.best AS stop_outcome, is_arrested, d.best AS stop_duration,
       drugs_related_stop, p.best AS vehicle_number, loaded_at
FROM stop_log s
LEFT JOIN m c ON c.col = 'country_name' AND c.spelling = trim(s.country_name)
LEFT JOIN m g ON g.col = 'driver_gender' AND g.spelling = trim(s.driver_gender)
LEFT JOIN m r ON r.col = 'driver_race' AND r.spelling = trim(s.driver_race)
LEFT JOIN m v ON v.col = 'violation' AND v.spelling = trim(s.violation)
LEFT JOIN m o ON o.col = 'stop_outcome' AND o.spelling = trim(s.stop_outcome)
LEFT JOIN m d ON d.col = 'stop_duration' AND d.spelling = trim(s.stop_duration)
LEFT JOIN m p ON p.col = 'vehicle_number' AND p.spelling = trim(s.vehicle_number)
