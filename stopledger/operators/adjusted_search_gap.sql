-- Search rate of each race against all others: overall, and weighted over groups of one county and violation.
WITH s AS (
  SELECT driver_race, country_name, violation, CAST(COALESCE(search_conducted, false) AS INT) AS searched
  FROM stop_log WHERE driver_race IS NOT NULL AND country_name IS NOT NULL AND violation IS NOT NULL
), r AS (SELECT DISTINCT driver_race AS race FROM s
), g AS (
  SELECT race, country_name, violation,
         COUNT(*) FILTER (driver_race = race) AS n1, COALESCE(SUM(searched) FILTER (driver_race = race), 0) AS a,
         COUNT(*) FILTER (driver_race <> race) AS n0, COALESCE(SUM(searched) FILTER (driver_race <> race), 0) AS c
  FROM s, r GROUP BY ALL
)
SELECT race AS driver_race, CAST(SUM(n1) AS BIGINT) AS total_stops, CAST(SUM(a) AS BIGINT) AS total_searches,
       (SUM(a) / SUM(n1)) / NULLIF(SUM(c) / NULLIF(SUM(n0), 0), 0) AS raw_ratio,
       SUM(a * n0 / (n1 + n0)) / NULLIF(SUM(c * n1 / (n1 + n0)), 0) AS adjusted_ratio
FROM g GROUP BY race
