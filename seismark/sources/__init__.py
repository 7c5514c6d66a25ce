"""Readers and writers: typed catalog, raw feed lines, reports and job requests."""
