"""Reusable DataFrame transformations and table writes that the jobs are built from."""
