"""I/O for tables, CSV files, incoming deliveries, the model registry and scratch storage."""
