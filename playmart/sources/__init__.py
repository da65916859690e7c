"""Readers for the store's inputs: Parquet tables, keyed JSON, CSV and the lookup service."""
