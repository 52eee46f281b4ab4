"""Writers: Parquet, CSV, JSON lines, JDBC and topics."""
