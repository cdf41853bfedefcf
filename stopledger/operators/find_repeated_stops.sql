-- Stop entries stored more than once, with loads and exact copies.
WITH d AS (SELECT DISTINCT * FROM stop_log),
     c AS (SELECT stop_id, COUNT(*) AS copies, COUNT(DISTINCT loaded_at) AS loads,
                  MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
           FROM stop_log GROUP BY stop_id HAVING COUNT(*) > 1),
     u AS (SELECT stop_id, COUNT(*) AS distinct_rows FROM d GROUP BY stop_id)
SELECT c.stop_id, c.copies, c.loads, c.first_loaded_at, c.last_loaded_at, c.copies - u.distinct_rows AS exact_copies
FROM c JOIN u USING (stop_id)
