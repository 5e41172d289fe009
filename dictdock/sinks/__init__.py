"""Writers for named files, ZIP archives, reloadable Parquet tables and SQL databases."""
