"""Readers and writers for input tables, incoming CSV files, exports and persisted state."""
