"""Readers and writers: CSV files, catalog tables and provider documents."""
