"""Sources and sinks: bronze Parquet feeds, CSV landing folders and the layered lake."""
