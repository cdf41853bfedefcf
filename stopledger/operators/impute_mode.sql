-- Every null of the sixteen ledger columns filled with its column's mode.
SELECT
  stop_id,
  COALESCE(stop_date, (SELECT stop_date FROM stop_log WHERE stop_date IS NOT NULL GROUP BY stop_date ORDER BY COUNT(*) DESC, stop_date ASC LIMIT 1)) AS stop_date,
  COALESCE(stop_time, (SELECT stop_time FROM stop_log WHERE stop_time IS NOT NULL GROUP BY stop_time ORDER BY COUNT(*) DESC, stop_time ASC LIMIT 1)) AS stop_time,
  COALESCE(country_name, (SELECT country_name FROM stop_log WHERE country_name IS NOT NULL GROUP BY country_name ORDER BY COUNT(*) DESC, country_name ASC LIMIT 1)) AS country_name,
  COALESCE(driver_gender, (SELECT driver_gender FROM stop_log WHERE driver_gender IS NOT NULL GROUP BY driver_gender ORDER BY COUNT(*) DESC, driver_gender ASC LIMIT 1)) AS driver_gender,
  COALESCE(driver_age_raw, (SELECT driver_age_raw FROM stop_log WHERE driver_age_raw IS NOT NULL GROUP BY driver_age_raw ORDER BY COUNT(*) DESC, driver_age_raw ASC LIMIT 1)) AS driver_age_raw,
  COALESCE(driver_age, (SELECT driver_age FROM stop_log WHERE driver_age IS NOT NULL GROUP BY driver_age ORDER BY COUNT(*) DESC, driver_age ASC LIMIT 1)) AS driver_age,
  COALESCE(driver_race, (SELECT driver_race FROM stop_log WHERE driver_race IS NOT NULL GROUP BY driver_race ORDER BY COUNT(*) DESC, driver_race ASC LIMIT 1)) AS driver_race,
  COALESCE(violation_raw, (SELECT violation_raw FROM stop_log WHERE violation_raw IS NOT NULL GROUP BY violation_raw ORDER BY COUNT(*) DESC, violation_raw ASC LIMIT 1)) AS violation_raw,
  COALESCE(violation, (SELECT violation FROM stop_log WHERE violation IS NOT NULL GROUP BY violation ORDER BY COUNT(*) DESC, violation ASC LIMIT 1)) AS violation,
  COALESCE(search_conducted, (SELECT search_conducted FROM stop_log WHERE search_conducted IS NOT NULL GROUP BY search_conducted ORDER BY COUNT(*) DESC, search_conducted ASC LIMIT 1)) AS search_conducted,
  COALESCE(search_type, (SELECT search_type FROM stop_log WHERE search_type IS NOT NULL GROUP BY search_type ORDER BY COUNT(*) DESC, search_type ASC LIMIT 1)) AS search_type,
  COALESCE(stop_outcome, (SELECT stop_outcome FROM stop_log WHERE stop_outcome IS NOT NULL GROUP BY stop_outcome ORDER BY COUNT(*) DESC, stop_outcome ASC LIMIT 1)) AS stop_outcome,
  COALESCE(is_arrested, (SELECT is_arrested FROM stop_log WHERE is_arrested IS NOT NULL GROUP BY is_arrested ORDER BY COUNT(*) DESC, is_arrested ASC LIMIT 1)) AS is_arrested,
  COALESCE(stop_duration, (SELECT stop_duration FROM stop_log WHERE stop_duration IS NOT NULL GROUP BY stop_duration ORDER BY COUNT(*) DESC, stop_duration ASC LIMIT 1)) AS stop_duration,
  COALESCE(drugs_related_stop, (SELECT drugs_related_stop FROM stop_log WHERE drugs_related_stop IS NOT NULL GROUP BY drugs_related_stop ORDER BY COUNT(*) DESC, drugs_related_stop ASC LIMIT 1)) AS drugs_related_stop,
  COALESCE(vehicle_number, (SELECT vehicle_number FROM stop_log WHERE vehicle_number IS NOT NULL GROUP BY vehicle_number ORDER BY COUNT(*) DESC, vehicle_number ASC LIMIT 1)) AS vehicle_number,
  loaded_at
FROM stop_log
