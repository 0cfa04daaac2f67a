"""Models trained on source data. Each is stored as a warehouse table and read back for scoring."""
