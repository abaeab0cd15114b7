"""Sources and sinks: portfolio tables, delimited export files, CSV/JSON/Parquet writers."""
