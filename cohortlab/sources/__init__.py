"""Input tables: declared schemas, Parquet scans, delimited-text readers and report writers."""
