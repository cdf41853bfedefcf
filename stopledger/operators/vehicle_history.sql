-- One history row per exact plate.
SELECT vehicle_number, COUNT(*) AS total_stops,
       COUNT(*) FILTER (WHERE search_conducted) AS total_searches,
       COUNT(*) FILTER (WHERE drugs_related_stop) AS drug_related_stops,
       COUNT(*) FILTER (WHERE is_arrested) AS total_arrests,
       COUNT(DISTINCT country_name) AS counties,
       MIN(stop_date) AS first_stop_date, MAX(stop_date) AS last_stop_date
FROM stop_log WHERE vehicle_number IS NOT NULL
GROUP BY vehicle_number
