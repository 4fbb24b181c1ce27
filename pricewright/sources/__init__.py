"""Readers and writers: Parquet tables, CSV, JSON documents, landed report
responses, JDBC and versioned publishing."""
