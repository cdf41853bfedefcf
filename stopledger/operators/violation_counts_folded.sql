-- Stops per violation with surrounding spaces, case and accents ignored.
WITH v AS (
  SELECT violation, lower(strip_accents(trim(violation))) AS folded
  FROM stop_log WHERE violation IS NOT NULL AND trim(violation) <> ''
)
SELECT MIN(lower(trim(violation))) AS violation_key, COUNT(*) AS total_stops, COUNT(DISTINCT violation) AS variants
FROM v GROUP BY folded
ORDER BY total_stops DESC, violation_key
