-- Every null filled with a zero of its type; dates and times stay null.
SELECT
  COALESCE(stop_id, 0) AS stop_id,
  stop_date,
  COALESCE(stop_time, 0) AS stop_time,
  COALESCE(country_name, '0') AS country_name,
  COALESCE(driver_gender, '0') AS driver_gender,
  COALESCE(driver_age_raw, 0) AS driver_age_raw,
  COALESCE(driver_age, 0) AS driver_age,
  COALESCE(driver_race, '0') AS driver_race,
  COALESCE(violation_raw, '0') AS violation_raw,
  COALESCE(violation, '0') AS violation,
  COALESCE(search_conducted, false) AS search_conducted,
  COALESCE(search_type, '0') AS search_type,
  COALESCE(stop_outcome, '0') AS stop_outcome,
  COALESCE(is_arrested, false) AS is_arrested,
  COALESCE(stop_duration, '0') AS stop_duration,
  COALESCE(drugs_related_stop, false) AS drugs_related_stop,
  COALESCE(vehicle_number, '0') AS vehicle_number,
  loaded_at
FROM stop_log
