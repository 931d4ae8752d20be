"""Daily payments file pipeline: ingestion, archiving, recovery and monitoring."""
