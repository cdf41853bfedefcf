-- Every ledger row and column.
SELECT * FROM stop_log
