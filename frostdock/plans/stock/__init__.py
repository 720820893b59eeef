"""Stock reports on lots, pallets and locations: inventory levels, dwell times and lineage."""
