"""Column functions implemented as native Spark expressions."""
