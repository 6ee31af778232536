"""Readers and writers for input tables, CSV files, graphs, job outputs and keyed tables."""
