"""Spark jobs for a cold-storage business: fact loads, labour costing and operations reports."""

__version__ = "0.1.0"
