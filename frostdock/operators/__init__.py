"""Generic DataFrame operators with no warehouse-specific logic.

Every operator is exact and handles data skew: rows for a hot key are either aggregated before the
shuffle or distributed across many tasks.
"""
