"""Data sources and sinks: input tables, release files, the warehouse and shared scratch storage."""
