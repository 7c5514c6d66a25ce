"""Whole jobs: each reads its tables from a folder and returns a DataFrame."""
