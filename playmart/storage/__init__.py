"""Storage for job results: shared scratch space and Parquet tables."""
