"""Sources and sinks: Parquet tables, CSV exports, export-line tables and the catalog."""
