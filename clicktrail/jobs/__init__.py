"""Batch jobs that process input tables and write their results to an output folder."""
