"""Indicators expressed as shares of the user population."""
