"""Batch jobs, organized into one package per domain.

In each package, ``queries`` runs the jobs on a dataset directory, ``steps`` runs individual
steps for inspection, and ``sql`` holds the equivalent DuckDB SQL used by the tests.
"""
