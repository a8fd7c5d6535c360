"""Sources and sinks: declared-schema readers, the Parquet lake, CSV masters and the warehouse."""
