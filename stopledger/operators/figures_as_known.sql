-- The headline numbers over the rows loaded by the end of each month.
WITH months AS (
  SELECT UNNEST(generate_series(date_trunc('month', MIN(loaded_at)), date_trunc('month', MAX(loaded_at)), INTERVAL 1 MONTH)) AS month FROM stop_log
)
SELECT last_day(CAST(month AS DATE)) AS month_end,
       COUNT(*) AS total_stops,
       COUNT(*) FILTER (lower(stop_outcome) LIKE '%arrest%') AS total_arrests,
       COUNT(*) FILTER (lower(stop_outcome) LIKE '%warning%') AS total_warnings,
       COUNT(*) FILTER (drugs_related_stop) AS drug_related_stops
FROM months JOIN stop_log ON loaded_at < month + INTERVAL 1 MONTH
GROUP BY month
