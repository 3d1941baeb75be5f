"""Jobs that map tables to statements, each demonstrating one R2RML feature."""
