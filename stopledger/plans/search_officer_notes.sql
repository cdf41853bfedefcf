-- The ten notes with the highest BM25 score for each of the three default search texts.
WITH first_load AS (
  SELECT stop_id, ARG_MIN(struct_pack(t := violation_raw), loaded_at).t AS note
  FROM stop_log GROUP BY stop_id
), notes AS (
  SELECT stop_id, note, regexp_extract_all(lower(note), '[\p{L}\p{Nd}]+') AS words FROM first_load WHERE note IS NOT NULL
), size AS (
  SELECT COUNT(*) AS n, AVG(len(words)) AS mean FROM notes
), searches AS (
  SELECT UNNEST(['license suspended tow', 'plate mismatch', 'broken tail light']) AS search_text
), wanted AS (
  SELECT DISTINCT search_text, UNNEST(regexp_extract_all(lower(search_text), '[\p{L}\p{Nd}]+')) AS word FROM searches
), hits AS (
  SELECT stop_id, word, len(words) AS d, len(list_filter(words, lambda w: w = word)) AS f
  FROM notes, (SELECT DISTINCT word FROM wanted) WHERE list_contains(words, word)
), spread AS (
  SELECT word, COUNT(*) AS k FROM hits GROUP BY word
), scored AS (
  SELECT search_text, stop_id,
         ROUND(SUM(LN(1 + (n - k + 0.5) / (k + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * d / mean)), 6) AS score
  FROM hits JOIN spread USING (word) JOIN wanted USING (word), size GROUP BY search_text, stop_id
), ranked AS (
  SELECT search_text, CAST(ROW_NUMBER() OVER (PARTITION BY search_text ORDER BY score DESC, stop_id) AS INTEGER) AS place, stop_id, score
  FROM scored
)
SELECT search_text, place, stop_id, score, note AS violation_raw FROM ranked JOIN notes USING (stop_id) WHERE place <= 10
