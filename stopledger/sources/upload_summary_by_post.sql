-- Per check post: workbooks, declared and received lines, data lines and disagreeing workbooks.
WITH l AS (
  SELECT file_id, COUNT(*) AS lines_found,
         COUNT(*) FILTER (WHERE NOT (
           (stop_date IS NULL AND stop_time IS NULL AND country_name IS NULL AND driver_gender IS NULL
            AND driver_age_raw IS NULL AND driver_age IS NULL AND driver_race IS NULL AND violation_raw IS NULL
            AND violation IS NULL AND search_conducted IS NULL AND search_type IS NULL AND stop_outcome IS NULL
            AND is_arrested IS NULL AND stop_duration IS NULL AND drugs_related_stop IS NULL AND vehicle_number IS NULL)
           OR ((stop_date IS NULL OR stop_date = 'stop_date') AND (stop_time IS NULL OR stop_time = 'stop_time')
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
            AND (vehicle_number IS NULL OR vehicle_number = 'vehicle_number'))
         )) AS data_lines
  FROM sheet_rows GROUP BY file_id
), f AS (
  SELECT s.file_id, s.post_code, s.declared_rows, COALESCE(l.lines_found, 0) AS lines_found,
         COALESCE(l.data_lines, 0) AS data_lines
  FROM sheet_files s LEFT JOIN l USING (file_id)
)
SELECT post_code, COUNT(*) AS workbooks, SUM(declared_rows) AS declared_lines,
       CAST(SUM(lines_found) AS BIGINT) AS lines_found, CAST(SUM(data_lines) AS BIGINT) AS data_lines,
       COUNT(*) FILTER (WHERE declared_rows IS NOT NULL AND declared_rows <> lines_found) AS mismatched_workbooks,
       COUNT(*) FILTER (WHERE declared_rows IS NULL) AS undeclared_workbooks
FROM f GROUP BY post_code
ORDER BY post_code
