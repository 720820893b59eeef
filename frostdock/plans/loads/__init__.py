"""Load source system extracts into fact tables, and audit and repair those tables."""
