"""Storage layer: versioned Parquet tables, one per tenant, topic and record type."""
