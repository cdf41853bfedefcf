-- Kept stops whose plate (not the placeholder) has at least 3 stops in the 24 hours up to the stop.
WITH kept AS (
  SELECT * FROM stop_log QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY loaded_at) = 1
), m AS (
  SELECT stop_id, vehicle_number, CAST(stop_date - DATE '1970-01-01' AS BIGINT) * 86400 + stop_time AS moment
  FROM kept
  WHERE vehicle_number IS NOT NULL AND stop_date IS NOT NULL AND stop_time IS NOT NULL
    AND vehicle_number <> 'TEMP-0000'
), c AS (
  SELECT *, COUNT(*) OVER (PARTITION BY vehicle_number ORDER BY moment
                           RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW) AS stops_in_window
  FROM m
)
SELECT stop_id, vehicle_number, to_timestamp(moment) AS alert_moment, stops_in_window
FROM c WHERE stops_in_window >= 3
