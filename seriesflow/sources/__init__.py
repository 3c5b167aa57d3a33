"""I/O for input tables, the data store, the statistics service, CSV files and SQL databases."""
