"""Data sources and sinks: source tables, tenant stores and the warehouse."""
