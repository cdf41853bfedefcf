-- Required fields, flags and age range of every prediction request.
WITH checks AS (
  SELECT *, concat_ws(',', CASE WHEN driver_gender IS NULL OR driver_gender = '' THEN 'driver_gender' END, CASE WHEN country_name IS NULL OR country_name = '' THEN 'country_name' END, CASE WHEN driver_race IS NULL OR driver_race = '' THEN 'driver_race' END, CASE WHEN search_conducted IS NULL OR search_conducted = '' THEN 'search_conducted' END, CASE WHEN drugs_related_stop IS NULL OR drugs_related_stop = '' THEN 'drugs_related_stop' END, CASE WHEN stop_duration IS NULL OR stop_duration = '' THEN 'stop_duration' END) AS missing_fields,
         COALESCE((search_conducted IS NOT NULL AND search_conducted <> '' AND search_conducted NOT IN ('0', '1')) OR (drugs_related_stop IS NOT NULL AND drugs_related_stop <> '' AND drugs_related_stop NOT IN ('0', '1')), false) AS bad_flag,
         COALESCE(driver_age NOT BETWEEN 16 AND 100, true) AS age_out_of_range
  FROM predict_requests
), valid AS (
  SELECT *, missing_fields = '' AND NOT bad_flag AND NOT age_out_of_range AS is_valid FROM checks
)
SELECT request_id, is_valid, missing_fields, bad_flag, age_out_of_range FROM valid
