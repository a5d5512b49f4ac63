"""I/O for table stores, raw data deliveries, streaming feeds and scratch storage."""
