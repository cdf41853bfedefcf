-- Per county: stops loaded more than 48 hours after the stop, of the stops that have a date and time.
WITH m AS (
  SELECT country_name,
         CAST(stop_date - DATE '1970-01-01' AS BIGINT) * 86400 + stop_time AS moment,
         epoch_us(loaded_at) // 1000000 AS loaded
  FROM stop_log WHERE country_name IS NOT NULL
), g AS (
  SELECT country_name, COUNT(*) AS total_stops,
         COUNT(*) FILTER (WHERE moment IS NULL) AS undated_stops,
         COUNT(*) FILTER (WHERE loaded - moment > 48 * 3600) AS late_stops,
         MAX(CAST(trunc((loaded - moment) / 3600) AS BIGINT)) AS max_lag_hours
  FROM m GROUP BY country_name
)
SELECT country_name, total_stops, undated_stops, late_stops,
       CASE WHEN total_stops - undated_stops > 0
            THEN CAST((20000 * late_stops + (total_stops - undated_stops)) // (2 * (total_stops - undated_stops)) AS DOUBLE) / 100
       END AS late_percentage,
       max_lag_hours
FROM g
ORDER BY late_percentage DESC NULLS LAST, country_name
