"""Writers: Parquet and CSV files, query-shaped tables, versioned tables and JDBC."""
