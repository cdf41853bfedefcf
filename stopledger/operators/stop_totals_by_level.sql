-- Every subtotal of stops, searches and arrests by county, year and violation.
SELECT COALESCE(NULLIF(concat_ws(',', CASE GROUPING(country_name) WHEN 0 THEN 'country_name' END,
                                 CASE GROUPING(year) WHEN 0 THEN 'year' END,
                                 CASE GROUPING(violation) WHEN 0 THEN 'violation' END), ''), 'all') AS level,
       country_name, year, violation,
       COUNT(*) AS total_stops, COUNT(*) FILTER (search_conducted) AS total_searches, COUNT(*) FILTER (is_arrested) AS total_arrests
FROM (SELECT *, CAST(YEAR(stop_date) AS INTEGER) AS year FROM stop_log)
GROUP BY CUBE (country_name, year, violation)
