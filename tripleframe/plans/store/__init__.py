"""Jobs that reshape the statement store."""
