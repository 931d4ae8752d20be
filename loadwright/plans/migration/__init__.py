"""Reconcile a migrated table against its source, then diagnose and repair discrepancies."""
