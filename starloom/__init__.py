"""Load and maintain a bank's star schema on Spark: SCD2 dimensions, facts and a run log."""

__version__ = "0.1.0"
