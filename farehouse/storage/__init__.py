"""Storage for the warehouse layers as Parquet tables in the session catalog."""
