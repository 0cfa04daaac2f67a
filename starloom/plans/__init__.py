"""Batch jobs. ``starloom.jobs`` lists those that read from a directory of source tables."""
