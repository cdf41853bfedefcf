-- Ledger rows of valid forms that do not repeat an equal form of the 30 seconds before.
SELECT request_id, stop_date, stop_time, country_name, driver_gender, driver_age AS driver_age_raw, driver_age, driver_race,
       CAST(NULL AS VARCHAR) AS violation_raw, CAST(NULL AS VARCHAR) AS violation, search_conducted = '1' AS search_conducted,
       NULLIF(search_type, '') AS search_type, CAST(NULL AS VARCHAR) AS stop_outcome, CAST(NULL AS BOOLEAN) AS is_arrested,
       stop_duration, drugs_related_stop = '1' AS drugs_related_stop, NULLIF(vehicle_number, '') AS vehicle_number
FROM predict_requests r
WHERE driver_gender <> '' AND country_name <> '' AND driver_race <> '' AND stop_duration <> ''
  AND search_conducted IN ('0', '1') AND drugs_related_stop IN ('0', '1') AND driver_age BETWEEN 16 AND 100
  AND NOT EXISTS (
    SELECT 1 FROM predict_requests e
    WHERE e.request_id < r.request_id AND e.submitted_at BETWEEN r.submitted_at - INTERVAL 30 SECOND AND r.submitted_at
      AND e.stop_date = r.stop_date AND e.stop_time = r.stop_time AND e.driver_age = r.driver_age
      AND e.country_name = r.country_name AND e.driver_gender = r.driver_gender AND e.driver_race = r.driver_race
      AND e.search_conducted = r.search_conducted AND e.drugs_related_stop = r.drugs_related_stop AND e.stop_duration = r.stop_duration
      AND e.search_type IS NOT DISTINCT FROM r.search_type AND e.vehicle_number IS NOT DISTINCT FROM r.vehicle_number)
