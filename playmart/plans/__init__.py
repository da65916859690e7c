"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write output also take `output_dir`. If it is omitted, they do a trial run in a scratch directory.
"""
