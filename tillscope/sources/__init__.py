"""Data sources and sinks: schemas, the store, the run registry, CSV files and scratch storage."""
