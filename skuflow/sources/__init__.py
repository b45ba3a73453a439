"""Readers and writers: snapshot tables, key lists, staging and import CSV files."""
