"""Readers and writers: XML feeds, Parquet tables, text reports, named tables and databases."""
