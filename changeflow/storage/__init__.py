"""Parquet storage on a shared file system that tolerates crashes and replayed batches."""
