"""Wage allocation to activities and customers, and the monthly jobs that write the results."""
