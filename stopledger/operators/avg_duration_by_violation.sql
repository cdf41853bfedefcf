-- Mean leading number of the duration label per violation (null violation is a group), half up to 2 places.
WITH v AS (
  SELECT violation,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(stop_duration, '^ *([+-]?[0-9]+(?:[.][0-9]+)?)', 1), '')
                  AS DECIMAL(38, 6)), 0) AS x
  FROM stop_log WHERE stop_duration IS NOT NULL
), g AS (
  SELECT violation, CAST(SUM(x) * 1000000 AS HUGEINT) AS u, COUNT(*) AS n FROM v GROUP BY violation
)
SELECT violation,
       SIGN(u) * CAST((200 * ABS(u) + n * 1000000) // (2 * n * 1000000) AS DOUBLE) / 100 AS avg_stop_duration
FROM g
ORDER BY avg_stop_duration DESC, violation ASC NULLS FIRST
