"""Structured Streaming jobs over the live visit log and the live requests."""
