-- Predictions of each year's complete stops from the stops of earlier years, and how many were right.
WITH h AS (
  SELECT *, year(stop_date) AS y, [driver_gender, CAST(driver_age AS VARCHAR), driver_race, stop_duration, CAST(search_conducted AS VARCHAR), CAST(drugs_related_stop AS VARCHAR)] AS k
  FROM (SELECT * FROM stop_log QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY loaded_at) = 1)
  WHERE stop_date IS NOT NULL
), c AS (
  SELECT * FROM h WHERE driver_gender IS NOT NULL AND driver_age IS NOT NULL AND driver_race IS NOT NULL
    AND stop_duration IS NOT NULL AND search_conducted IS NOT NULL AND drugs_related_stop IS NOT NULL
), t AS (SELECT * FROM c WHERE stop_outcome IS NOT NULL AND violation IS NOT NULL
), p AS (
  SELECT a.k, a.y, c.stop_outcome AS o, c.violation AS v
  FROM (SELECT DISTINCT k, y FROM t) a JOIN c ON c.k = a.k AND c.y < a.y
), po AS (
  SELECT k, y, o FROM p WHERE o IS NOT NULL GROUP BY k, y, o
  QUALIFY row_number() OVER (PARTITION BY k, y ORDER BY COUNT(*) DESC, o) = 1
), pv AS (
  SELECT k, y, v FROM p WHERE v IS NOT NULL GROUP BY k, y, v
  QUALIFY row_number() OVER (PARTITION BY k, y ORDER BY COUNT(*) DESC, v) = 1
), b AS (
  SELECT a.y, h.stop_outcome AS o FROM (SELECT DISTINCT y FROM h) a JOIN h ON h.y < a.y WHERE h.stop_outcome IS NOT NULL GROUP BY a.y, o
  QUALIFY row_number() OVER (PARTITION BY a.y ORDER BY COUNT(*) DESC, o) = 1
), s AS (
  SELECT t.y, t.stop_outcome, t.violation, po.o, pv.v, b.o AS usual,
         CASE WHEN m.k IS NULL THEN 'fallback' WHEN po.o IS NULL OR pv.v IS NULL THEN 'error' ELSE 'matched' END AS status
  FROM t LEFT JOIN (SELECT DISTINCT k, y FROM p) m ON m.k = t.k AND m.y = t.y
  LEFT JOIN po ON po.k = t.k AND po.y = t.y LEFT JOIN pv ON pv.k = t.k AND pv.y = t.y LEFT JOIN b ON b.y = t.y
)
SELECT CAST(y AS INT) AS year, status, COUNT(*) AS stops,
       COUNT(*) FILTER (stop_outcome = CASE status WHEN 'matched' THEN o WHEN 'fallback' THEN 'Warning or Citation' ELSE 'Error' END) AS outcome_hits,
       COUNT(*) FILTER (violation = CASE status WHEN 'matched' THEN v WHEN 'fallback' THEN 'Speeding' ELSE 'Error' END) AS violation_hits,
       COUNT(*) FILTER (stop_outcome = usual) AS baseline_hits
FROM s GROUP BY y, status
