"""Shared test utilities."""


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""
