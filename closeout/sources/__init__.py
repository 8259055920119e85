"""Data sources and sinks: Parquet folders, versioned stores, SQL dumps, text logs and JDBC."""
