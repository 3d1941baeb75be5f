"""Errors raised before any data is read. Malformed data fails the Spark job that reads it."""

INVALID_SYNTAX = "Invalid syntax"
XML_PARSING_ERROR = "XML parsing error"
NOT_RDF_XML = "Invalid RDF/XML"
UNKNOWN_FILE_TYPE = "Cannot determine file type"
UNREADABLE_FILE = "Cannot read file"
DATA_ERROR = "R2RML data error"


class TripleframeError(Exception):
    """Base class for all tripleframe errors."""


class NoFilesError(TripleframeError):
    """A path or pattern matches no files."""


class FileTypeError(TripleframeError):
    """A file's RDF format cannot be determined, or the requested format is unsupported."""


class UnreadableFileError(TripleframeError):
    """A listed file cannot be opened or decompressed."""


class InvalidLineError(TripleframeError):
    """A strict read found a malformed line at ``line_no`` in the file ``path``."""

    def __init__(self, path: str, line_no: int, line: str):
        super().__init__(f"{INVALID_SYNTAX} in {path} at line {line_no}: {line}")
        self.path, self.line_no = path, line_no


class ExportError(TripleframeError):
    """An export cannot run. ``outcome`` is the error code used in reports."""

    outcome = "failed"


class NoMappingError(ExportError):
    outcome = "no_mapping"


class MappingNotFoundError(ExportError):
    outcome = "mapping_not_found"


class MappingParseError(ExportError):
    outcome = "parse_error"


class InvalidMappingError(ExportError):
    outcome = "not_valid"


class OutputFormatError(ExportError):
    outcome = "unknown_format"


class QueryError(ExportError):
    outcome = "query_error"


class DataError(ExportError):
    outcome = "data_error"
