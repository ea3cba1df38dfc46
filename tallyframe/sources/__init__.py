"""Readers and writers: Parquet tables, CSV ledgers and files, HTML reports,
versioned current-state tables, JDBC and HTTP lookups."""
