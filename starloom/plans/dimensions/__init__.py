"""SCD Type 2 dimensions: definitions, loading and recovery."""
