"""The ETL run log and reports on load runs."""
