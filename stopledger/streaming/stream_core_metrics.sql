-- Final result of the headline-number stream: the four numbers over every arrived row.
SELECT COUNT(*) AS total_stops,
       COUNT(*) FILTER (WHERE lower(stop_outcome) LIKE '%arrest%') AS total_arrests,
       COUNT(*) FILTER (WHERE lower(stop_outcome) LIKE '%warning%') AS total_warnings,
       COUNT(*) FILTER (WHERE drugs_related_stop) AS drug_related_stops
FROM stop_log
