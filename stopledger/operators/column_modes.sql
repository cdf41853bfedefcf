-- Most frequent non-null value of each ledger column as text; ties to the smallest value of the column's type.
SELECT 'stop_date' AS column_name,
       (SELECT strftime(stop_date, '%Y-%m-%d') FROM stop_log WHERE stop_date IS NOT NULL GROUP BY stop_date ORDER BY COUNT(*) DESC, stop_date ASC LIMIT 1) AS mode_value,
       COALESCE((SELECT COUNT(*) FROM stop_log WHERE stop_date IS NOT NULL GROUP BY stop_date ORDER BY COUNT(*) DESC, stop_date ASC LIMIT 1), 0) AS mode_count
UNION ALL
SELECT 'stop_time' AS column_name,
       (SELECT CAST(stop_time AS VARCHAR) FROM stop_log WHERE stop_time IS NOT NULL GROUP BY stop_time ORDER BY COUNT(*) DESC, stop_time ASC LIMIT 1) AS mode_value,
       COALESCE((SELECT COUNT(*) FROM stop_log WHERE stop_time IS NOT NULL GROUP BY stop_time ORDER BY COUNT(*) DESC, stop_time ASC LIMIT 1), 0) AS mode_count
UNION ALL
SELECT 'country_name' AS column_name,
       (SELECT CAST(country_name AS VARCHAR) FROM stop_log WHERE country_name IS NOT NULL GROUP BY country_name ORDER BY COUNT(*) DESC, country_name ASC LIMIT 1) AS mode_value,
       COALESCE((SELECT COUNT(*) FROM stop_log WHERE country_name IS NOT NULL GROUP BY country_name ORDER BY COUNT(*) DESC, country_name ASC LIMIT 1), 0) AS mode_count
UNION ALL
SELECT 'driver_gender' AS column_name,
       (SELECT CAST(driver_gender AS VARCHAR) FROM stop_log WHERE driver_gender IS NOT NULL GROUP BY driver_gender ORDER BY COUNT(*) DESC, driver_gender ASC LIMIT 1) AS mode_value,
       COALESCE((SELECT COUNT(*) FROM stop_log WHERE driver_gender IS NOT NULL GROUP BY driver_gender ORDER BY COUNT(*) DESC, driver_gender ASC LIMIT 1), 0) AS mode_count
UNION ALL
SELECT 'driver_age_raw' AS column_name,
       (SELECT CAST(driver_age_raw AS VARCHAR) FROM stop_log WHERE driver_age_raw IS NOT NULL GROUP BY driver_age_raw ORDER BY COUNT(*) DESC, driver_age_raw ASC LIMIT 1) AS mode_value,
       COALESCE((SELECT COUNT(*) FROM stop_log WHERE driver_age_raw IS NOT NULL GROUP BY driver_age_raw ORDER BY COUNT(*) DESC, driver_age_raw ASC LIMIT 1), 0) AS mode_count
UNION ALL
SELECT 'driver_age' AS column_name,
       (SELECT CAST(driver_age AS VARCHAR) FROM stop_log WHERE driver_age IS NOT NULL GROUP BY driver_age ORDER BY COUNT(*) DESC, driver_age ASC LIMIT 1) AS mode_value,
       COALESCE((SELECT COUNT(*) FROM stop_log WHERE driver_age IS NOT NULL GROUP BY driver_age ORDER BY COUNT(*) DESC, driver_age ASC LIMIT 1), 0) AS mode_count
UNION ALL
SELECT 'driver_race' AS column_name,
       (SELECT CAST(driver_race AS VARCHAR) FROM stop_log WHERE driver_race IS NOT NULL GROUP BY driver_race ORDER BY COUNT(*) DESC, driver_race ASC LIMIT 1) AS mode_value,
       COALESCE((SELECT COUNT(*) FROM stop_log WHERE driver_race IS NOT NULL GROUP BY driver_race ORDER BY COUNT(*) DESC, driver_race ASC LIMIT 1), 0) AS mode_count
UNION ALL
SELECT 'violation_raw' AS column_name,
       (SELECT CAST(violation_raw AS VARCHAR) FROM stop_log WHERE violation_raw IS NOT NULL GROUP BY violation_raw ORDER BY COUNT(*) DESC, violation_raw ASC LIMIT 1) AS mode_value,
       COALESCE((SELECT COUNT(*) FROM stop_log WHERE violation_raw IS NOT NULL GROUP BY violation_raw ORDER BY COUNT(*) DESC, violation_raw ASC LIMIT 1), 0) AS mode_count
UNION ALL
SELECT 'violation' AS column_name,
       (SELECT CAST(violation AS VARCHAR) FROM stop_log WHERE violation IS NOT NULL GROUP BY violation ORDER BY COUNT(*) DESC, violation ASC LIMIT 1) AS mode_value,
       COALESCE((SELECT COUNT(*) FROM stop_log WHERE violation IS NOT NULL GROUP BY violation ORDER BY COUNT(*) DESC, violation ASC LIMIT 1), 0) AS mode_count
UNION ALL
SELECT 'search_conducted' AS column_name,
       (SELECT CASE WHEN search_conducted THEN 'true' ELSE 'false' END FROM stop_log WHERE search_conducted IS NOT NULL GROUP BY search_conducted ORDER BY COUNT(*) DESC, search_conducted ASC LIMIT 1) AS mode_value,
       COALESCE((SELECT COUNT(*) FROM stop_log WHERE search_conducted IS NOT NULL GROUP BY search_conducted ORDER BY COUNT(*) DESC, search_conducted ASC LIMIT 1), 0) AS mode_count
UNION ALL
SELECT 'search_type' AS column_name,
       (SELECT CAST(search_type AS VARCHAR) FROM stop_log WHERE search_type IS NOT NULL GROUP BY search_type ORDER BY COUNT(*) DESC, search_type ASC LIMIT 1) AS mode_value,
       COALESCE((SELECT COUNT(*) FROM stop_log WHERE search_type IS NOT NULL GROUP BY search_type ORDER BY COUNT(*) DESC, search_type ASC LIMIT 1), 0) AS mode_count
UNION ALL
SELECT 'stop_outcome' AS column_name,
       (SELECT CAST(stop_outcome AS VARCHAR) FROM stop_log WHERE stop_outcome IS NOT NULL GROUP BY stop_outcome ORDER BY COUNT(*) DESC, stop_outcome ASC LIMIT 1) AS mode_value,
       COALESCE((SELECT COUNT(*) FROM stop_log WHERE stop_outcome IS NOT NULL GROUP BY stop_outcome ORDER BY COUNT(*) DESC, stop_outcome ASC LIMIT 1), 0) AS mode_count
UNION ALL
SELECT 'is_arrested' AS column_name,
       (SELECT CASE WHEN is_arrested THEN 'true' ELSE 'false' END FROM stop_log WHERE is_arrested IS NOT NULL GROUP BY is_arrested ORDER BY COUNT(*) DESC, is_arrested ASC LIMIT 1) AS mode_value,
       COALESCE((SELECT COUNT(*) FROM stop_log WHERE is_arrested IS NOT NULL GROUP BY is_arrested ORDER BY COUNT(*) DESC, is_arrested ASC LIMIT 1), 0) AS mode_count
UNION ALL
SELECT 'stop_duration' AS column_name,
       (SELECT CAST(stop_duration AS VARCHAR) FROM stop_log WHERE stop_duration IS NOT NULL GROUP BY stop_duration ORDER BY COUNT(*) DESC, stop_duration ASC LIMIT 1) AS mode_value,
       COALESCE((SELECT COUNT(*) FROM stop_log WHERE stop_duration IS NOT NULL GROUP BY stop_duration ORDER BY COUNT(*) DESC, stop_duration ASC LIMIT 1), 0) AS mode_count
UNION ALL
SELECT 'drugs_related_stop' AS column_name,
       (SELECT CASE WHEN drugs_related_stop THEN 'true' ELSE 'false' END FROM stop_log WHERE drugs_related_stop IS NOT NULL GROUP BY drugs_related_stop ORDER BY COUNT(*) DESC, drugs_related_stop ASC LIMIT 1) AS mode_value,
       COALESCE((SELECT COUNT(*) FROM stop_log WHERE drugs_related_stop IS NOT NULL GROUP BY drugs_related_stop ORDER BY COUNT(*) DESC, drugs_related_stop ASC LIMIT 1), 0) AS mode_count
UNION ALL
SELECT 'vehicle_number' AS column_name,
       (SELECT CAST(vehicle_number AS VARCHAR) FROM stop_log WHERE vehicle_number IS NOT NULL GROUP BY vehicle_number ORDER BY COUNT(*) DESC, vehicle_number ASC LIMIT 1) AS mode_value,
       COALESCE((SELECT COUNT(*) FROM stop_log WHERE vehicle_number IS NOT NULL GROUP BY vehicle_number ORDER BY COUNT(*) DESC, vehicle_number ASC LIMIT 1), 0) AS mode_count
