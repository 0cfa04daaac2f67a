"""Data sources and sinks: source tables, warehouse tables, databases and delimited files."""
