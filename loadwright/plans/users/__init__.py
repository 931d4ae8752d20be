"""Pipelines that build the users table, its change history and data quality reports from a paginated API."""
