"""Sources and sinks: folders of CSV and ZIP files, and Parquet tables."""
