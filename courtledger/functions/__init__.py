"""Scalar functions that build Spark SQL expression strings."""
