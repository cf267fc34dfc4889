"""Data I/O: schema definitions, CSV files, versioned outputs and scratch tables."""
