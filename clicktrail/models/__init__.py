"""Recommenders and other models trained on visit data."""
