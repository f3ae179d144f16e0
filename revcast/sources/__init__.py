"""Sources and sinks: Parquet layer tables, landing JSON, audit log, HTTP fetches."""
