-- All sets of two or more reasons that at least 1% of the searches with a reason have.
WITH RECURSIVE searches AS (
  SELECT list_sort(list_distinct(list_filter(list_transform(string_split(search_type, ','), lambda x: trim(x, e' \t\n\r')), lambda x: x <> ''))) AS reasons
  FROM stop_log WHERE search_type IS NOT NULL
), counted AS (
  SELECT reasons, COUNT(*) AS n FROM searches WHERE len(reasons) > 0 GROUP BY reasons
), sets(reasons, n, last, chosen) AS (
  SELECT reasons, n, r, [r] FROM (SELECT reasons, n, UNNEST(reasons) AS r FROM counted)
  UNION ALL
  SELECT reasons, n, r, list_append(chosen, r) FROM (SELECT reasons, n, last, chosen, UNNEST(reasons) AS r FROM sets) WHERE r > last
), total AS (
  SELECT SUM(n) AS n FROM counted
), supports AS (
  SELECT chosen, SUM(n) AS stops FROM sets GROUP BY chosen
), chance AS (
  SELECT s.chosen, PRODUCT(one.stops / total.n) AS expected
  FROM (SELECT chosen, UNNEST(chosen) AS r FROM supports) s JOIN supports one ON one.chosen = [s.r], total GROUP BY s.chosen
)
SELECT array_to_string(chosen, ',') AS reasons, CAST(stops AS BIGINT) AS stops,
       CAST((20000 * stops + total.n) // (2 * total.n) AS DOUBLE) / 100 AS share_percentage, stops / total.n / expected AS lift
FROM supports JOIN chance USING (chosen), total
WHERE len(chosen) > 1 AND 100 * stops >= total.n
