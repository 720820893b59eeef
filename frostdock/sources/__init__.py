"""I/O for input tables, landing files, persisted result tables and the catalog."""
