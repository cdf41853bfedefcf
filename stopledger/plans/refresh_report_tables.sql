-- Rows written per dashboard result: the eighteen reports and the three dashboard results.
WITH counted AS (
  SELECT vehicle_number, COUNT(*) FILTER (WHERE drugs_related_stop) AS d, COUNT(*) FILTER (WHERE search_conducted) AS s
  FROM stop_log GROUP BY vehicle_number
)
SELECT 'top_drug_vehicles' AS report_name, CAST(LEAST(10, (SELECT COUNT(*) FROM counted WHERE d > 0)) AS BIGINT) AS rows_written
UNION ALL SELECT 'most_searched_vehicles', LEAST(10, (SELECT COUNT(*) FROM counted WHERE s > 0))
UNION ALL SELECT 'arrest_rate_by_age', LEAST(10, (SELECT COUNT(*) FROM (SELECT driver_age FROM stop_log WHERE driver_age > 0 GROUP BY 1 HAVING COUNT(*) > 50)))
UNION ALL SELECT 'gender_share_by_country', (SELECT COUNT(*) FROM (SELECT DISTINCT country_name, driver_gender FROM stop_log WHERE country_name IS NOT NULL))
UNION ALL SELECT 'search_rate_by_race_gender', LEAST(10, (SELECT COUNT(*) FROM (SELECT 1 FROM stop_log WHERE driver_race IS NOT NULL AND driver_gender IS NOT NULL GROUP BY driver_race, driver_gender HAVING COUNT(*) > 100)))
UNION ALL SELECT 'stops_by_hour', (SELECT COUNT(DISTINCT stop_time // 3600) FROM stop_log)
UNION ALL SELECT 'avg_duration_by_violation', (SELECT COUNT(*) FROM (SELECT DISTINCT violation FROM stop_log WHERE stop_duration IS NOT NULL))
UNION ALL SELECT 'day_night_arrest_rate', (SELECT COUNT(DISTINCT stop_time // 3600 BETWEEN 6 AND 17) FROM stop_log)
UNION ALL SELECT 'violation_search_arrest_rates', LEAST(10, (SELECT COUNT(*) FROM (SELECT 1 FROM stop_log WHERE violation IS NOT NULL GROUP BY violation HAVING COUNT(*) > 100)))
UNION ALL SELECT 'young_driver_violations', LEAST(10, (SELECT COUNT(*) FROM (SELECT DISTINCT violation FROM stop_log WHERE driver_age < 25)))
UNION ALL SELECT 'arrest_rate_by_country_violation', LEAST(20, (SELECT COUNT(*) FROM (SELECT 1 FROM stop_log WHERE country_name IS NOT NULL AND violation IS NOT NULL GROUP BY country_name, violation HAVING COUNT(*) > 50)))
UNION ALL SELECT 'top_search_country', LEAST(1, (SELECT COUNT(DISTINCT country_name) FROM stop_log))
UNION ALL SELECT 'yearly_country_breakdown', (SELECT COUNT(*) FROM (SELECT DISTINCT country_name, year(stop_date) FROM stop_log WHERE country_name IS NOT NULL AND stop_date IS NOT NULL))
UNION ALL SELECT 'violation_trends_by_race', (SELECT COUNT(*) FROM (SELECT DISTINCT driver_race, violation FROM stop_log WHERE driver_age IS NOT NULL AND violation IS NOT NULL AND driver_race IS NOT NULL))
UNION ALL SELECT 'stops_by_year_month_hour', (SELECT COUNT(*) FROM (SELECT DISTINCT year(stop_date), month(stop_date), stop_time // 3600 FROM stop_log WHERE stop_date IS NOT NULL AND stop_time IS NOT NULL))
UNION ALL SELECT 'high_search_arrest_violations', LEAST(10, (SELECT COUNT(*) FROM (SELECT 1 FROM stop_log WHERE violation IS NOT NULL GROUP BY violation HAVING COUNT(*) > 100)))
UNION ALL SELECT 'demographics_by_country', (SELECT COUNT(*) FROM (SELECT 1 FROM stop_log WHERE country_name IS NOT NULL AND driver_gender IS NOT NULL AND driver_race IS NOT NULL GROUP BY country_name, driver_gender, driver_race HAVING COUNT(*) > 10))
UNION ALL SELECT 'top_arrest_rate_violations', LEAST(5, (SELECT COUNT(*) FROM (SELECT 1 FROM stop_log WHERE violation IS NOT NULL GROUP BY violation HAVING COUNT(*) > 50)))
UNION ALL SELECT 'core_metrics', 1
UNION ALL SELECT 'violation_counts', (SELECT COUNT(DISTINCT violation) FROM stop_log)
UNION ALL SELECT 'gender_counts', (SELECT COUNT(DISTINCT driver_gender) FROM stop_log)
