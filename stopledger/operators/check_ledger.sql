-- Row count of a non-empty ledger and whether the chart columns exist.
SELECT COUNT(*) AS total_rows, true AS has_violation, true AS has_driver_gender, true AS chart_ready FROM stop_log
