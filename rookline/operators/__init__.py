"""Generic table operators: projections, windows, set operations, time scans and checks."""
