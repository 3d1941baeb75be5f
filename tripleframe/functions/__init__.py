"""Column expressions for RDF terms. All of them run in the JVM."""
