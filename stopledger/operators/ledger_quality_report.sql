-- Nulls, exact distinct values and values outside the entry form's domains, per ledger column.
SELECT 'stop_id' AS column_name, COUNT(*) FILTER (WHERE stop_id IS NULL) AS null_count, COUNT(DISTINCT stop_id) AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM stop_log
UNION ALL
SELECT 'stop_date' AS column_name, COUNT(*) FILTER (WHERE stop_date IS NULL) AS null_count, COUNT(DISTINCT stop_date) AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM stop_log
UNION ALL
SELECT 'stop_time' AS column_name, COUNT(*) FILTER (WHERE stop_time IS NULL) AS null_count, COUNT(DISTINCT stop_time) AS distinct_count, COUNT(*) FILTER (WHERE stop_time IS NOT NULL AND stop_time NOT BETWEEN 0 AND 86399) AS out_of_domain FROM stop_log
UNION ALL
SELECT 'country_name' AS column_name, COUNT(*) FILTER (WHERE country_name IS NULL) AS null_count, COUNT(DISTINCT country_name) AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM stop_log
UNION ALL
SELECT 'driver_gender' AS column_name, COUNT(*) FILTER (WHERE driver_gender IS NULL) AS null_count, COUNT(DISTINCT driver_gender) AS distinct_count, COUNT(*) FILTER (WHERE driver_gender IS NOT NULL AND driver_gender NOT IN ('Male', 'Female')) AS out_of_domain FROM stop_log
UNION ALL
SELECT 'driver_age_raw' AS column_name, COUNT(*) FILTER (WHERE driver_age_raw IS NULL) AS null_count, COUNT(DISTINCT driver_age_raw) AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM stop_log
UNION ALL
SELECT 'driver_age' AS column_name, COUNT(*) FILTER (WHERE driver_age IS NULL) AS null_count, COUNT(DISTINCT driver_age) AS distinct_count, COUNT(*) FILTER (WHERE driver_age IS NOT NULL AND driver_age NOT BETWEEN 16 AND 100) AS out_of_domain FROM stop_log
UNION ALL
SELECT 'driver_race' AS column_name, COUNT(*) FILTER (WHERE driver_race IS NULL) AS null_count, COUNT(DISTINCT driver_race) AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM stop_log
UNION ALL
SELECT 'violation_raw' AS column_name, COUNT(*) FILTER (WHERE violation_raw IS NULL) AS null_count, COUNT(DISTINCT violation_raw) AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM stop_log
UNION ALL
SELECT 'violation' AS column_name, COUNT(*) FILTER (WHERE violation IS NULL) AS null_count, COUNT(DISTINCT violation) AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM stop_log
UNION ALL
SELECT 'search_conducted' AS column_name, COUNT(*) FILTER (WHERE search_conducted IS NULL) AS null_count, COUNT(DISTINCT search_conducted) AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM stop_log
UNION ALL
SELECT 'search_type' AS column_name, COUNT(*) FILTER (WHERE search_type IS NULL) AS null_count, COUNT(DISTINCT search_type) AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM stop_log
UNION ALL
SELECT 'stop_outcome' AS column_name, COUNT(*) FILTER (WHERE stop_outcome IS NULL) AS null_count, COUNT(DISTINCT stop_outcome) AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM stop_log
UNION ALL
SELECT 'is_arrested' AS column_name, COUNT(*) FILTER (WHERE is_arrested IS NULL) AS null_count, COUNT(DISTINCT is_arrested) AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM stop_log
UNION ALL
SELECT 'stop_duration' AS column_name, COUNT(*) FILTER (WHERE stop_duration IS NULL) AS null_count, COUNT(DISTINCT stop_duration) AS distinct_count, COUNT(*) FILTER (WHERE stop_duration IS NOT NULL AND stop_duration NOT IN (SELECT label FROM duration_labels)) AS out_of_domain FROM stop_log
UNION ALL
SELECT 'drugs_related_stop' AS column_name, COUNT(*) FILTER (WHERE drugs_related_stop IS NULL) AS null_count, COUNT(DISTINCT drugs_related_stop) AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM stop_log
UNION ALL
SELECT 'vehicle_number' AS column_name, COUNT(*) FILTER (WHERE vehicle_number IS NULL) AS null_count, COUNT(DISTINCT vehicle_number) AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM stop_log
UNION ALL
SELECT 'loaded_at' AS column_name, COUNT(*) FILTER (WHERE loaded_at IS NULL) AS null_count, COUNT(DISTINCT loaded_at) AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM stop_log
