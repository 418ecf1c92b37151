"""Readers and loaders: Parquet inputs, raw JSON files and their typed staging."""
