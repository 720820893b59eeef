"""Publish tables and reports to the catalog for SQL users."""
