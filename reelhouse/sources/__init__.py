"""Sources and sinks: declared source tables, the Parquet lake, JDBC and CSV."""
