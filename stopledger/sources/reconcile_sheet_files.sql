-- Declared line counts against lines received, by kind of line.
WITH l AS (
  SELECT file_id,
         CASE
           WHEN stop_date IS NULL AND stop_time IS NULL AND country_name IS NULL AND driver_gender IS NULL
                AND driver_age_raw IS NULL AND driver_age IS NULL AND driver_race IS NULL AND violation_raw IS NULL
                AND violation IS NULL AND search_conducted IS NULL AND search_type IS NULL AND stop_outcome IS NULL
                AND is_arrested IS NULL AND stop_duration IS NULL AND drugs_related_stop IS NULL
                AND vehicle_number IS NULL THEN 'blank'
           WHEN (stop_date IS NULL OR stop_date = 'stop_date') AND (stop_time IS NULL OR stop_time = 'stop_time')
                AND (country_name IS NULL OR country_name = 'country_name')
                AND (driver_gender IS NULL OR driver_gender = 'driver_gender')
                AND (driver_age_raw IS NULL OR driver_age_raw = 'driver_age_raw')
                AND (driver_age IS NULL OR driver_age = 'driver_age')
                AND (driver_race IS NULL OR driver_race = 'driver_race')
                AND (violation_raw IS NULL OR violation_raw = 'violation_raw')
                AND (violation IS NULL OR violation = 'violation')
                AND (search_conducted IS NULL OR search_conducted = 'search_conducted')
                AND (search_type IS NULL OR search_type = 'search_type')
                AND (stop_outcome IS NULL OR stop_outcome = 'stop_outcome')
                AND (is_arrested IS NULL OR is_arrested = 'is_arrested')
                AND (stop_duration IS NULL OR stop_duration = 'stop_duration')
                AND (drugs_related_stop IS NULL OR drugs_related_stop = 'drugs_related_stop')
                AND (vehicle_number IS NULL OR vehicle_number = 'vehicle_number') THEN 'header'
           ELSE 'data'
         END AS kind
  FROM sheet_rows
), g AS (
  SELECT file_id, COUNT(*) AS lines_found, COUNT(*) FILTER (WHERE kind = 'data') AS data_lines,
         COUNT(*) FILTER (WHERE kind = 'blank') AS blank_lines, COUNT(*) FILTER (WHERE kind = 'header') AS header_lines
  FROM l GROUP BY file_id
)
SELECT f.file_id, f.file_name, f.declared_rows, COALESCE(g.lines_found, 0) AS lines_found,
       COALESCE(g.data_lines, 0) AS data_lines, COALESCE(g.blank_lines, 0) AS blank_lines,
       COALESCE(g.header_lines, 0) AS header_lines,
       CASE WHEN f.declared_rows IS NULL THEN 'unknown'
            WHEN f.declared_rows = COALESCE(g.lines_found, 0) THEN 'ok' ELSE 'mismatch' END AS status
FROM sheet_files f LEFT JOIN g USING (file_id)
