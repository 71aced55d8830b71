"""Writers of enriched records as partitioned Parquet."""
