-- Mean stop length in real minutes per violation, from the label table's range midpoints.
WITH j AS (
  SELECT s.violation, l.low_minutes + COALESCE(l.high_minutes, l.low_minutes) AS half
  FROM stop_log s LEFT JOIN duration_labels l ON s.stop_duration = l.label
), g AS (
  SELECT violation, COUNT(half) AS matched_stops, COUNT(*) FILTER (WHERE half IS NULL) AS unmatched_stops,
         SUM(half) AS t
  FROM j GROUP BY violation
)
SELECT violation, matched_stops, unmatched_stops,
       CASE WHEN matched_stops > 0 THEN CAST((100 * t + matched_stops) // (2 * matched_stops) AS DOUBLE) / 100 END
         AS avg_minutes
FROM g
ORDER BY violation NULLS FIRST
