-- Ten most common violations among drivers under 25 (age 0 kept, null age dropped).
SELECT violation, COUNT(*) AS total_stops
FROM stop_log WHERE driver_age < 25
GROUP BY violation
ORDER BY total_stops DESC, violation ASC NULLS FIRST
LIMIT 10
