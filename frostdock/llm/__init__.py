"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. They read only their documented columns, so extra columns
never cause name collisions. Nothing else in the library depends on this package.
"""
