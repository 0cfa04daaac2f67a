"""Short example jobs, one per building block, that read full source tables. Use as templates."""
