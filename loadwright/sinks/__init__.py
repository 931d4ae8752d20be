"""Data sinks: tables and CSV archives with atomic writes."""
