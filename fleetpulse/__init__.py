"""Monitoring analytics for a fleet of offline-first app instances, built on PySpark."""

__version__ = "0.1.0"
