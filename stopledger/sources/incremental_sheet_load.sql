-- Final content of the restartable load: every kept line once, typed, with its workbook's name.
WITH kept AS (
  SELECT * FROM sheet_rows
  WHERE NOT (stop_date IS NULL AND stop_time IS NULL AND country_name IS NULL AND driver_gender IS NULL AND driver_age_raw IS NULL AND driver_age IS NULL AND driver_race IS NULL AND violation_raw IS NULL AND violation IS NULL AND search_conducted IS NULL AND search_type IS NULL AND stop_outcome IS NULL AND is_arrested IS NULL AND stop_duration IS NULL AND drugs_related_stop IS NULL AND vehicle_number IS NULL)
    AND NOT ((stop_date IS NULL OR stop_date = 'stop_date') AND (stop_time IS NULL OR stop_time = 'stop_time') AND (country_name IS NULL OR country_name = 'country_name') AND (driver_gender IS NULL OR driver_gender = 'driver_gender') AND (driver_age_raw IS NULL OR driver_age_raw = 'driver_age_raw') AND (driver_age IS NULL OR driver_age = 'driver_age') AND (driver_race IS NULL OR driver_race = 'driver_race') AND (violation_raw IS NULL OR violation_raw = 'violation_raw') AND (violation IS NULL OR violation = 'violation') AND (search_conducted IS NULL OR search_conducted = 'search_conducted') AND (search_type IS NULL OR search_type = 'search_type') AND (stop_outcome IS NULL OR stop_outcome = 'stop_outcome') AND (is_arrested IS NULL OR is_arrested = 'is_arrested') AND (stop_duration IS NULL OR stop_duration = 'stop_duration') AND (drugs_related_stop IS NULL OR drugs_related_stop = 'drugs_related_stop') AND (vehicle_number IS NULL OR vehicle_number = 'vehicle_number'))
),
typed AS (
  SELECT file_id, row_number,
    CASE
      WHEN regexp_matches(trim(stop_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$') THEN CAST(try_strptime(substr(trim(stop_date), 1, 10), '%Y-%m-%d') AS DATE)
      WHEN regexp_matches(trim(stop_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(trim(stop_date), '%m/%d/%Y') AS DATE)
      WHEN regexp_matches(trim(stop_date), '^[0-9]{1,7}$') AND CAST(trim(stop_date) AS INTEGER) <= 2958465 THEN DATE '1899-12-30' + CAST(trim(stop_date) AS INTEGER)
    END AS stop_date,
    CASE
      WHEN regexp_matches(trim(stop_time), '^[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$') THEN
        CASE WHEN CAST(split_part(trim(stop_time), ':', 1) AS INTEGER) <= 23 AND CAST(split_part(trim(stop_time), ':', 2) AS INTEGER) <= 59 AND CASE WHEN split_part(trim(stop_time), ':', 3) = '' THEN 0 ELSE CAST(split_part(trim(stop_time), ':', 3) AS INTEGER) END <= 59 THEN CAST(split_part(trim(stop_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(stop_time), ':', 2) AS INTEGER) * 60 + CASE WHEN split_part(trim(stop_time), ':', 3) = '' THEN 0 ELSE CAST(split_part(trim(stop_time), ':', 3) AS INTEGER) END END
      WHEN regexp_matches(trim(stop_time), '^(0|0?[.][0-9]+|0[.])$') THEN
        CAST(round(CAST(trim(stop_time) AS DECIMAL(38, 18)) * 86400) AS INTEGER) % 86400
    END AS stop_time,
    country_name AS country_name,
    driver_gender AS driver_gender,
    CASE WHEN regexp_matches(trim(driver_age_raw), '^[+-]?[0-9]{1,9}([.]0)?$') THEN CAST(regexp_extract(trim(driver_age_raw), '^([+-]?[0-9]{1,9})', 1) AS INTEGER) END AS driver_age_raw,
    CASE WHEN regexp_matches(trim(driver_age), '^[+-]?[0-9]{1,9}([.]0)?$') THEN CAST(regexp_extract(trim(driver_age), '^([+-]?[0-9]{1,9})', 1) AS INTEGER) END AS driver_age,
    driver_race AS driver_race,
    violation_raw AS violation_raw,
    violation AS violation,
    CASE WHEN lower(trim(search_conducted)) IN ('true', '1') THEN true WHEN lower(trim(search_conducted)) IN ('false', '0') THEN false END AS search_conducted,
    search_type AS search_type,
    stop_outcome AS stop_outcome,
    CASE WHEN lower(trim(is_arrested)) IN ('true', '1') THEN true WHEN lower(trim(is_arrested)) IN ('false', '0') THEN false END AS is_arrested,
    stop_duration AS stop_duration,
    CASE WHEN lower(trim(drugs_related_stop)) IN ('true', '1') THEN true WHEN lower(trim(drugs_related_stop)) IN ('false', '0') THEN false END AS drugs_related_stop,
    vehicle_number AS vehicle_number
  FROM kept
)
SELECT t.file_id, t.row_number, f.file_name AS loaded_file_name, t.stop_date, t.stop_time, t.country_name, t.driver_gender, t.driver_age_raw, t.driver_age, t.driver_race, t.violation_raw, t.violation, t.search_conducted, t.search_type, t.stop_outcome, t.is_arrested, t.stop_duration, t.drugs_related_stop, t.vehicle_number
FROM typed t JOIN sheet_files f ON t.file_id = f.file_id
