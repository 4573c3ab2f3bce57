"""Readers and writers: raw Parquet tables, text-line formats, message topics and reports."""
