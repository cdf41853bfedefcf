-- The first five ledger rows by load time, entry number, then every other column, nulls first.
SELECT * FROM stop_log
ORDER BY loaded_at NULLS FIRST, stop_id NULLS FIRST, stop_date NULLS FIRST, stop_time NULLS FIRST,
         country_name NULLS FIRST, driver_gender NULLS FIRST, driver_age_raw NULLS FIRST, driver_age NULLS FIRST,
         driver_race NULLS FIRST, violation_raw NULLS FIRST, violation NULLS FIRST, search_conducted NULLS FIRST,
         search_type NULLS FIRST, stop_outcome NULLS FIRST, is_arrested NULLS FIRST, stop_duration NULLS FIRST,
         drugs_related_stop NULLS FIRST, vehicle_number NULLS FIRST
LIMIT 5
