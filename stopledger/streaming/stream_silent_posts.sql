-- Uploads with no later one of the same post within 14 days, if the newest upload of any post is more than 14 days later.
WITH uploads AS (
  SELECT DISTINCT post_code, uploaded_at FROM sheet_files
), followed AS (
  SELECT post_code, uploaded_at,
         LEAD(uploaded_at) OVER (PARTITION BY post_code ORDER BY uploaded_at) AS next_at,
         (SELECT MAX(uploaded_at) FROM sheet_files) AS newest
  FROM uploads
)
SELECT post_code, uploaded_at AS last_upload_at, uploaded_at + INTERVAL 336 HOURS AS alert_at
FROM followed
WHERE (next_at IS NULL OR next_at > uploaded_at + INTERVAL 336 HOURS) AND newest > uploaded_at + INTERVAL 336 HOURS
