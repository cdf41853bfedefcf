-- An empty target after appending the ledger as one batch of its sixteen columns.
SELECT stop_date, stop_time, country_name, driver_gender, driver_age_raw, driver_age, driver_race, violation_raw,
       violation, search_conducted, search_type, stop_outcome, is_arrested, stop_duration, drugs_related_stop,
       vehicle_number
FROM stop_log
