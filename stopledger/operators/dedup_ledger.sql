-- One row per stop entry: its earliest load.
SELECT * FROM stop_log
QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY loaded_at) = 1
