"""Balance and customer reports built directly from the source tables."""
