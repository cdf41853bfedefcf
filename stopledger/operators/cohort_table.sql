-- Size and independent modal outcome and violation of every six-attribute cohort.
WITH base AS (SELECT * FROM stop_log WHERE driver_gender IS NOT NULL AND driver_age IS NOT NULL AND search_conducted IS NOT NULL AND stop_duration IS NOT NULL AND drugs_related_stop IS NOT NULL AND driver_race IS NOT NULL),
sizes AS (SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race, COUNT(*) AS match_count FROM base GROUP BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race),
outcomes AS (
  SELECT * FROM (
    SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race, stop_outcome AS mode_outcome,
           row_number() OVER (PARTITION BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race ORDER BY COUNT(*) DESC, stop_outcome) AS r
    FROM base WHERE stop_outcome IS NOT NULL GROUP BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race, stop_outcome
  ) WHERE r = 1
),
violations AS (
  SELECT * FROM (
    SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race, violation AS mode_violation,
           row_number() OVER (PARTITION BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race ORDER BY COUNT(*) DESC, violation) AS r
    FROM base WHERE violation IS NOT NULL GROUP BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race, violation
  ) WHERE r = 1
),
cohorts AS (
  SELECT s.driver_gender, s.driver_age, s.search_conducted, s.stop_duration, s.drugs_related_stop, s.driver_race, s.match_count, o.mode_outcome, v.mode_violation
  FROM sizes s
  LEFT JOIN outcomes o USING (driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race)
  LEFT JOIN violations v USING (driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, driver_race)
)
SELECT * FROM cohorts
