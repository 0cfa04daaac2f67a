"""Reusable DataFrame transformations composed by the jobs in ``starloom.plans``."""
