"""Readers and writers: parquet tables, delimited and text files, topics and databases."""
