"""Loads and monitors implemented as Structured Streaming queries that resume from checkpoints."""
