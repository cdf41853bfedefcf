-- Each request's stop time on a 12-hour clock and its date with the month's name.
SELECT r.request_id,
       CASE WHEN r.stop_time IS NOT NULL THEN printf('%02d:%02d %s', ((r.stop_time // 3600) + 11) % 12 + 1,
                                          (r.stop_time % 3600) // 60,
                                          CASE WHEN r.stop_time < 43200 THEN 'AM' ELSE 'PM' END) END AS time_label,
       strftime(r.stop_date, '%B %d, %Y') AS date_label
FROM predict_requests r
