-- Stops whose arrest flag disagrees with the outcome text.
SELECT stop_id, loaded_at, stop_outcome, is_arrested, lower(stop_outcome) LIKE '%arrest%' AS text_says_arrest
FROM stop_log
WHERE is_arrested IS NOT NULL AND stop_outcome IS NOT NULL AND is_arrested <> (lower(stop_outcome) LIKE '%arrest%')
