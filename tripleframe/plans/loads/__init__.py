"""Jobs that maintain a statement store."""
