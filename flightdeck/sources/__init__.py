"""Sources and sinks: Parquet tables, delivered text files, the message log and serving indexes."""
