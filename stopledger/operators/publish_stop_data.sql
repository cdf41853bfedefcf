-- Stops for the public: each combination of county, year and driver details is on at least 5 rows.
WITH coarse AS (
  SELECT country_name, CAST(year(stop_date) AS INTEGER) AS year, driver_gender,
         CASE WHEN driver_age BETWEEN 16 AND 100 THEN CAST(driver_age // 10 * 10 AS INTEGER) END AS age_from, driver_race,
         violation, search_conducted, stop_outcome, is_arrested, drugs_related_stop
  FROM stop_log QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY loaded_at) = 1
), sized AS (
  SELECT *, COUNT(*) OVER (PARTITION BY country_name, year, driver_gender, age_from, driver_race) >= 5 AS enough FROM coarse
), hidden AS (
  SELECT country_name, year, CASE WHEN enough THEN driver_gender END AS driver_gender, CASE WHEN enough THEN age_from END AS age_from,
         CASE WHEN enough THEN driver_race END AS driver_race,
         violation, search_conducted, stop_outcome, is_arrested, drugs_related_stop
  FROM sized
)
SELECT * FROM hidden
QUALIFY COUNT(*) OVER (PARTITION BY country_name, year, driver_gender, age_from, driver_race) >= 5
