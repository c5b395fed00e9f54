"""Writers: Parquet tables, atomic publishing and CSV exports."""
