-- The plain-language summary of every matched or fallback request.
WITH checks AS (
  SELECT *, concat_ws(',', CASE WHEN driver_gender IS NULL OR driver_gender = '' THEN 'driver_gender' END, CASE WHEN country_name IS NULL OR country_name = '' THEN 'country_name' END, CASE WHEN driver_race IS NULL OR driver_race = '' THEN 'driver_race' END, CASE WHEN search_conducted IS NULL OR search_conducted = '' THEN 'search_conducted' END, CASE WHEN drugs_related_stop IS NULL OR drugs_related_stop = '' THEN 'drugs_related_stop' END, CASE WHEN stop_duration IS NULL OR stop_duration = '' THEN 'stop_duration' END) AS missing_fields,
         COALESCE((search_conducted IS NOT NULL AND search_conducted <> '' AND search_conducted NOT IN ('0', '1')) OR (drugs_related_stop IS NOT NULL AND drugs_related_stop <> '' AND drugs_related_stop NOT IN ('0', '1')), false) AS bad_flag,
         COALESCE(driver_age NOT BETWEEN 16 AND 100, true) AS age_out_of_range
  FROM predict_requests
), valid AS (
  SELECT *, missing_fields = '' AND NOT bad_flag AND NOT age_out_of_range AS is_valid FROM checks
),
base AS (SELECT * FROM stop_log WHERE driver_gender IS NOT NULL AND driver_age IS NOT NULL AND search_conducted IS NOT NULL AND stop_duration IS NOT NULL AND drugs_related_stop IS NOT NULL AND driver_race IS NOT NULL),
sizes AS (SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race, COUNT(*) AS match_count FROM base GROUP BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race),
outcomes AS (
  SELECT * FROM (
    SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race, stop_outcome AS mode_outcome,
           row_number() OVER (PARTITION BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race ORDER BY COUNT(*) DESC, stop_outcome) AS r
    FROM base WHERE stop_outcome IS NOT NULL GROUP BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race, stop_outcome
  ) WHERE r = 1
),
violations AS (
  SELECT * FROM (
    SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race, violation AS mode_violation,
           row_number() OVER (PARTITION BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race ORDER BY COUNT(*) DESC, violation) AS r
    FROM base WHERE violation IS NOT NULL GROUP BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race, violation
  ) WHERE r = 1
),
cohorts AS (
  SELECT s.driver_gender, s.driver_age, s.search_conducted, s.stop_duration, s.drugs_related_stop, s.driver_race, s.match_count, o.mode_outcome, v.mode_violation
  FROM sizes s
  LEFT JOIN outcomes o USING (driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race)
  LEFT JOIN violations v USING (driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race)
),
joined AS (
  SELECT v.request_id, v.is_valid, c.match_count, c.mode_outcome, c.mode_violation
  FROM valid v LEFT JOIN cohorts c
    ON v.is_valid AND c.driver_gender = v.driver_gender AND c.driver_age = v.driver_age
   AND c.driver_race = v.driver_race AND c.stop_duration = v.stop_duration
   AND c.search_conducted = (v.search_conducted = '1') AND c.drugs_related_stop = (v.drugs_related_stop = '1')
),
status AS (
  SELECT *, CASE WHEN NOT is_valid THEN 'invalid'
                 WHEN COALESCE(match_count, 0) = 0 THEN 'fallback'
                 WHEN mode_outcome IS NULL OR mode_violation IS NULL THEN 'error'
                 ELSE 'matched' END AS status
  FROM joined
),
scored AS (
  SELECT request_id, status,
         CASE WHEN is_valid THEN COALESCE(match_count, 0) END AS match_count,
         CASE status WHEN 'invalid' THEN 'N/A' WHEN 'fallback' THEN 'Warning or Citation' WHEN 'error' THEN 'Error'
              ELSE mode_outcome END AS predicted_outcome,
         CASE status WHEN 'invalid' THEN 'N/A' WHEN 'fallback' THEN 'Speeding' WHEN 'error' THEN 'Error'
              ELSE mode_violation END AS predicted_violation
  FROM status
)
SELECT s.request_id, s.status,
       CASE WHEN s.status IN ('matched', 'fallback') THEN
         'Predicted violation: ' || s.predicted_violation || '. Predicted stop outcome: ' || s.predicted_outcome
         || '. A ' || COALESCE(CAST(r.driver_age AS VARCHAR), '') || ' year-old ' || COALESCE(r.driver_gender, '')
         || ' driver in ' || COALESCE(r.country_name, '') || ' was stopped at ' || COALESCE(CASE WHEN r.stop_time IS NOT NULL THEN printf('%02d:%02d %s', ((r.stop_time // 3600) + 11) % 12 + 1,
                                          (r.stop_time % 3600) // 60,
                                          CASE WHEN r.stop_time < 43200 THEN 'AM' ELSE 'PM' END) END, '')
         || ' on ' || COALESCE(strftime(r.stop_date, '%B %d, %Y'), '') || ' ('
         || CASE WHEN r.search_conducted = '1' THEN 'A search was conducted' ELSE 'No search was conducted' END
         || '), and the stop '
         || CASE WHEN r.drugs_related_stop = '1' THEN 'was drug-related' ELSE 'was not drug-related' END
         || '. Stop duration: ' || COALESCE(r.stop_duration, '') || '. Vehicle Number: '
         || COALESCE(r.vehicle_number, '') || '.'
       END AS summary
FROM scored s JOIN predict_requests r ON s.request_id = r.request_id
