"""I/O for the landing directory, raw exports, persisted tables and intermediate results."""
