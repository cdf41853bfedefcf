-- One summary row per county with its most common violation.
WITH g AS (
  SELECT country_name, COUNT(*) AS total_stops,
         COUNT(*) FILTER (WHERE search_conducted) AS total_searches,
         COUNT(*) FILTER (WHERE is_arrested) AS total_arrests,
         COUNT(*) FILTER (WHERE lower(stop_outcome) LIKE '%arrest%') AS outcome_arrests,
         COUNT(*) FILTER (WHERE lower(stop_outcome) LIKE '%warning%') AS outcome_warnings,
         COUNT(*) FILTER (WHERE drugs_related_stop) AS drug_related_stops
  FROM stop_log WHERE country_name IS NOT NULL GROUP BY country_name
), v AS (
  SELECT country_name, violation FROM (
    SELECT country_name, violation,
           row_number() OVER (PARTITION BY country_name ORDER BY COUNT(*) DESC, violation) AS r
    FROM stop_log WHERE country_name IS NOT NULL AND violation IS NOT NULL GROUP BY country_name, violation
  ) WHERE r = 1
)
SELECT g.country_name, total_stops, total_searches, total_arrests, outcome_arrests, outcome_warnings,
       drug_related_stops,
       CAST((20000 * total_arrests + total_stops) // (2 * total_stops) AS DOUBLE) / 100 AS arrest_rate_percentage,
       v.violation AS top_violation
FROM g LEFT JOIN v USING (country_name)
ORDER BY g.country_name
