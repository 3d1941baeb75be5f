"""Readers that parse RDF text from files or tables into statements."""
