"""Readers for the extract tables and for the CSV files that hubs and other systems deliver."""
