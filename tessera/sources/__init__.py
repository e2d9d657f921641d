"""Fixed table schemas, Parquet and text readers, and text writers."""
