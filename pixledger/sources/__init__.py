"""Data sources: buckets, tables, the version log and its CDC topic."""
