"""Jobs that profile and validate a graph."""
