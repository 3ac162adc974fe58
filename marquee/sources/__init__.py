"""Readers and writers: Parquet tables and catalog CSV deliveries."""
