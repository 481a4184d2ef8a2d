"""Storage layer: persisted tables, history tables, CSV exports and scratch tables."""
