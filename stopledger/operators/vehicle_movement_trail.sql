-- Every kept stop with the same plate's previous stop by moment, then stop_id.
WITH kept AS (
  SELECT * FROM stop_log QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY loaded_at) = 1
), m AS (
  SELECT stop_id, vehicle_number, country_name,
         CAST(stop_date - DATE '1970-01-01' AS BIGINT) * 86400 + stop_time AS moment
  FROM kept WHERE vehicle_number IS NOT NULL AND stop_date IS NOT NULL AND stop_time IS NOT NULL
), l AS (
  SELECT *,
         lag(stop_id) OVER w AS prev_stop_id,
         lag(country_name) OVER w AS prev_country_name,
         lag(moment) OVER w AS prev_moment,
         row_number() OVER w AS r
  FROM m WINDOW w AS (PARTITION BY vehicle_number ORDER BY moment, stop_id)
)
SELECT stop_id, vehicle_number, country_name, to_timestamp(moment) AS stop_moment,
       prev_stop_id, prev_country_name, moment - prev_moment AS gap_seconds,
       CASE WHEN r > 1 THEN country_name IS NOT NULL AND prev_country_name IS NOT NULL
                            AND country_name <> prev_country_name END AS moved
FROM l
