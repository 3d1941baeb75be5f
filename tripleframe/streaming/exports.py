"""Export a streaming DataFrame as RDF files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripleframe.mapping.apply import map_rows
from tripleframe.mapping.export import check_export, read_mapping_file
from tripleframe.mapping.writable import require_writable
from tripleframe.sinks.files import serialize_statements
from tripleframe.sources.files import read_output
from tripleframe.streaming.job import StreamJob


class StreamExport(StreamJob):
    """Apply an R2RML mapping with no logical table to each row, and append the statements to a folder.

    The mapping and format are validated on construction, before the stream starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        mapping: str,
        rdf_format: str | None = None,
    ):
        super().__init__(spark, root)
        self._export = check_export(read_mapping_file(spark, mapping), rdf_format)
        self.folder = f"{root}/statements.{self._export.syntax}"

    def statements(self) -> DataFrame:
        """Return the statements from all committed batches."""
        return read_output(self.spark, self.folder)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        mapping = self._export.mapping
        syntax = self._export.syntax
        statements_df = require_writable(map_rows(stream_df, mapping), mapping, syntax)
        serialized_df = serialize_statements(
            statements_df, syntax, mapping.may_need_iri_escapes
        )
        return serialized_df.writeStream.format("text").option("path", self.folder)
