"""Column-level helpers. Most take and return Spark SQL expression strings."""
