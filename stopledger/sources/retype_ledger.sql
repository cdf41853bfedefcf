-- The ledger with stop_duration and vehicle_number as text, every value unchanged.
SELECT stop_id, stop_date, stop_time, country_name, driver_gender, driver_age_raw, driver_age, driver_race,
       violation_raw, violation, search_conducted, search_type, stop_outcome, is_arrested,
       CAST(stop_duration AS VARCHAR) AS stop_duration, drugs_related_stop,
       CAST(vehicle_number AS VARCHAR) AS vehicle_number, loaded_at
FROM stop_log
