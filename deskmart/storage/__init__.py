"""Storage layer: scratch space, published Parquet tables and the warehouse layout."""
