"""Reading and writing layer tables: Parquet, CSV, catalog tables and file manifests."""
