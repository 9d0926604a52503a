"""Sources and sinks: parquet tables, CSV extracts, JDBC tables, versioned folders, request logs."""
