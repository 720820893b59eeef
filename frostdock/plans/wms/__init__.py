"""Labour minutes per worker and per customer, computed from legacy warehouse system (WMS) tasks."""
