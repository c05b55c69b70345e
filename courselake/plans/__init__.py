"""Jobs that modify tables: bronze, silver and gold, incremental loads, merges and erasure."""
