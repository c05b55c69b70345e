"""Table storage: Parquet directories published by atomic commits, and shared scratch space."""
