"""Convert between RDF graphs and Spark tables, and process graphs as DataFrames."""

import sys

from pyspark import cloudpickle

from tripleframe.mapping.apply import map_rows, map_tables
from tripleframe.mapping.export import export_triples, load_mapping
from tripleframe.mapping.reader import parse_mapping
from tripleframe.session import build_session
from tripleframe.sinks.files import write_triples
from tripleframe.sources.documents import (
    ReadOptions,
    check_documents,
    document_statements,
)
from tripleframe.sources.files import naming_lines, read_output, read_triples
from tripleframe.sources.lines import line_statements
from tripleframe.sources.listing import list_data_files
from tripleframe.sql import rdf_sql, register_functions

# Pickle the helpers that tasks call by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "ReadOptions",
    "build_session",
    "check_documents",
    "document_statements",
    "export_triples",
    "line_statements",
    "list_data_files",
    "load_mapping",
    "map_rows",
    "map_tables",
    "naming_lines",
    "parse_mapping",
    "read_output",
    "rdf_sql",
    "read_triples",
    "register_functions",
    "write_triples",
]
