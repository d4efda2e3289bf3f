"""Storage layer: Parquet tables in a warehouse directory, their catalog names, and scratch space."""
