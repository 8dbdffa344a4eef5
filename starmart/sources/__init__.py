"""Readers for raw inputs: JSON trees, delimited text and Parquet."""
