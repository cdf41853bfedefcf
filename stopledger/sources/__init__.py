"""Sources and sinks: declared-schema table reads, ledger writes and workbook ingestion."""
