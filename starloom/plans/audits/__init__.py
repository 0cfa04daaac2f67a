"""Source data quality checks for issues that would make a load drop, duplicate or misassign rows."""
