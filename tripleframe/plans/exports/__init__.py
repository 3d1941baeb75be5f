"""Jobs that write RDF files."""
