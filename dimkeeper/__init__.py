"""Sync reference (dimension) tables from a paginated JSON change API using Spark."""

__version__ = "0.1.0"
