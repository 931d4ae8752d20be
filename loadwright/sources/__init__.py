"""Data sources: stored tables, CSV files, HTTP services and replays of recorded traffic."""
