"""Table readers and writers for Parquet directories, relational databases and CSV exports."""
