"""Jobs that read RDF text."""
