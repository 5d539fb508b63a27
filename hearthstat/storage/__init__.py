"""Storage for job outputs: versioned Parquet tables and CSV exports."""
