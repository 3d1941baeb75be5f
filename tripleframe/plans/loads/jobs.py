"""Load dumps, patches and crawls into the statement store, or convert them to a new dump."""

from pyspark.sql import DataFrame, SparkSession

from tripleframe.loading.convert import convert_to_nquads
from tripleframe.loading.merge import merge_statements
from tripleframe.loading.patches import PATCH_KEY, apply_patches
from tripleframe.model import EXTENDED_COLUMNS
from tripleframe.plans.tables import read_dump_statements, read_table
from tripleframe.sinks.files import read_written_lines
from tripleframe.storage import scratch_folder


def load_merge_new_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dumps into a copy of the store, and return the inserted statements."""
    store = read_table(spark, data_dir, "quads")
    incoming = read_dump_statements(spark, data_dir)
    merged = merge_statements(store, incoming, scratch_folder(spark, "merged"))
    return merged.inserted.select(*EXTENDED_COLUMNS)


def load_apply_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the patch feed to a copy of the store, and return the patched store."""
    store = read_table(spark, data_dir, "quads")
    patches = read_table(spark, data_dir, "patch_lines")
    patched = apply_patches(store, patches, scratch_folder(spark, "patched"))
    return patched.statements.select(*PATCH_KEY, "source")


def convert_files_to_nquads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the crawl into one N-Quads dump, and return its lines."""
    documents = read_table(spark, data_dir, "rdf_files")
    return read_written_lines(
        spark, convert_to_nquads(documents, scratch_folder(spark, "dump")).dump
    )
