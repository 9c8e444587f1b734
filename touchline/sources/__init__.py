"""I/O for Parquet inputs, CSV deliveries, scratch storage and versioned outputs."""
