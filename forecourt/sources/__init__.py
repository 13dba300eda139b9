"""Data sources and sinks: input tables, CSV exports, scratch space and the warehouse."""
