"""Jobs that transfer tables between files and SQL databases, or run user-supplied SQL over them."""
