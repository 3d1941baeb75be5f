"""Writers that serialize statements to directories of RDF files."""
