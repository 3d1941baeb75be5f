"""RDF export jobs. Each reads its output back and returns the raw lines or parsed statements."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from tripleframe.functions.escapes import matches_fully
from tripleframe.functions.grammar import LANGUAGE_TAG
from tripleframe.mapping.changes import export_changeset
from tripleframe.mapping.export import export_triples, load_mapping, run_requests
from tripleframe.model import (
    IRI,
    LITERAL,
    LITERAL_COLUMNS,
    STATEMENT_COLUMNS,
    TRIPLE_COLUMNS,
    string_schema,
)
from tripleframe.operators.joins import splittable_join
from tripleframe.operators.patterns import co_occurrences, links
from tripleframe.operators.traversal import transitive_closure
from tripleframe.plans.tables import (
    EX,
    KG,
    STAFF_TABLES,
    bundled_mapping_path,
    read_dump_statements,
    read_table,
    register_views,
)
from tripleframe.sinks.files import write_triples, read_written_lines
from tripleframe.sinks.shards import write_shards
from tripleframe.sources.files import RdfFiles, read_output
from tripleframe.sources.listing import list_files
from tripleframe.storage import scratch_folder
from tripleframe.syntaxes import NQUADS, NTRIPLES, TURTLE
from tripleframe.vocabulary import RDF

logger = logging.getLogger(__name__)


def write_ntriples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the store as N-Triples, dropping graph names."""
    return read_written_lines(
        spark, _write_dump(read_table(spark, data_dir, "quads"), NTRIPLES)
    )


def write_nquads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the store as N-Quads."""
    return read_written_lines(
        spark, _write_dump(read_table(spark, data_dir, "quads"), NQUADS)
    )


def write_turtle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the store as Turtle, grouped by subject."""
    folder = _write_dump(read_table(spark, data_dir, "quads"), TURTLE)
    columns = (*TRIPLE_COLUMNS, *LITERAL_COLUMNS, "subject_kind", "object_kind")
    return read_output(spark, folder, columns=columns)


def publish_bulk_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the store into N-Quads files of up to 10,000 lines, keeping blank nodes together."""
    folder = scratch_folder(spark, "shards")
    write_shards(
        read_table(spark, data_dir, "quads"), folder, max_lines=10_000, is_stored=True
    )
    shards = RdfFiles(list_files(spark, folder), relative_to=folder)
    return shards.lines(numbered=False, tolerant=False).selectExpr(
        "path AS shard", "line"
    )


def roundtrip_long_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip whole documents and raw web pages through N-Quads, as one literal each."""
    documents = read_table(spark, data_dir, "documents").select(
        lit(EX + "documents").alias("graph"),
        concat(lit(KG + "document/"), "doc_id").alias("subject"),
        lit(EX + "text").alias("predicate"),
        col("text").alias("object"),
        when(matches_fully(col("lang"), LANGUAGE_TAG), col("lang")).alias(
            "object_lang"
        ),
    )
    pages = read_table(spark, data_dir, "pages").select(
        concat(lit(KG + "page/"), "page_id").alias("subject"),
        lit(EX + "html").alias("predicate"),
        col("html").alias("object"),
        lit(RDF + "HTML").alias("object_datatype"),
    )
    kinds = {
        "graph_kind": lit(IRI),
        "subject_kind": lit(IRI),
        "object_kind": lit(LITERAL),
    }
    statements = documents.unionByName(pages, allowMissingColumns=True).withColumns(
        kinds
    )
    return read_output(
        spark, _write_dump(statements.filter("object IS NOT NULL"), NQUADS)
    )


def export_inside_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export an employee query using a mapping that has no logical table."""
    query = read_table(spark, data_dir, "employees").select("empno", "ename", "deptno")
    return read_written_lines(spark, _export(spark, query, "staff_list"))


def export_query_turtle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the active employees, with their biographies and department names, as Turtle."""
    active_employees = read_table(spark, data_dir, "employees").filter("active")
    query = active_employees.join(
        read_table(spark, data_dir, "departments"), "deptno", "left"
    )
    return read_output(spark, _export(spark, query, "staff_profiles", TURTLE))


def export_full_nquads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export departments, employees and projects, linked to each other, into named graphs."""
    register_views(spark, data_dir, "employees", "departments", "projects")
    return read_output(spark, _export(spark, None, "organization", NQUADS))


def export_order_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse's customers, orders and line items as gzipped N-Triples."""
    register_views(spark, data_dir, "customer", "orders", "lineitem")
    folder = _export(spark, None, "orders", compression="gzip")
    return read_output(spark, folder, columns=(*TRIPLE_COLUMNS, "object_datatype"))


def export_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stored export requests. Rejected or failed ones are logged and produce no rows."""
    register_views(spark, data_dir, *STAFF_TABLES)
    requests = read_table(spark, data_dir, "export_jobs")
    outputs = [
        spark.createDataFrame([], string_schema("job_name", *STATEMENT_COLUMNS)).limit(
            0
        )
    ]
    for job in run_requests(requests, scratch_folder(spark, "exports")):
        if job.folder is None:
            logger.warning("Export %s: %s: %s", job.job_name, job.outcome, job.message)
        else:
            statements = read_output(spark, job.folder, file_type=job.syntax)
            outputs.append(statements.select(lit(job.job_name), "*"))
    return reduce(DataFrame.union, outputs)


def export_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stored export requests and report each outcome and committed statement count."""
    register_views(spark, data_dir, *STAFF_TABLES)
    requests = read_table(spark, data_dir, "export_jobs")
    jobs = run_requests(requests, scratch_folder(spark, "exports"))
    return spark.createDataFrame(
        [(job.job_name, job.outcome, job.syntax, job.statements) for job in jobs],
        string_schema("job_name", "outcome", "output_format") + ", statements long",
    )


def export_changesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the employees, and export the added and removed statements."""
    changeset = export_changeset(
        read_table(spark, data_dir, "employees"),
        read_table(spark, data_dir, "employee_changes"),
        "empno",
        load_mapping(spark, bundled_mapping_path(__file__, "staff_records")),
        scratch_folder(spark, "changeset"),
    )
    added = read_output(spark, changeset.added).selectExpr(
        "'added' AS change", *TRIPLE_COLUMNS
    )
    removed = read_output(spark, changeset.removed).selectExpr(
        "'removed'", *TRIPLE_COLUMNS
    )
    return added.union(removed)


def export_reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a link from each employee to each of their direct and indirect managers."""
    employees = read_table(spark, data_dir, "employees")
    edges = employees.selectExpr("empno AS start", "mgr AS end")
    valid_edges = splittable_join(
        edges, employees.selectExpr("empno AS end"), ["end"], "left_semi"
    )
    chain = transitive_closure(valid_edges).selectExpr(
        "start AS empno", "end AS superior"
    )
    return read_output(
        spark, _export(spark, chain, "reporting_chain"), columns=TRIPLE_COLUMNS
    )


def reshape_coauthors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive co-author pairs from the dumps and export them as a new graph."""
    pairs = co_occurrences(links(read_dump_statements(spark, data_dir), EX + "creator"))
    return read_output(
        spark, _export(spark, pairs, "coauthors"), columns=TRIPLE_COLUMNS
    )


def _write_dump(statements: DataFrame, syntax: str) -> str:
    folder = f"{scratch_folder(statements.sparkSession, 'dump')}.{syntax}"
    write_triples(statements, folder, syntax)
    return folder


def _export(
    spark: SparkSession,
    query: DataFrame | None,
    mapping_name: str,
    rdf_format: str | None = None,
    compression: str | None = None,
) -> str:
    folder = f"{scratch_folder(spark, mapping_name)}.{rdf_format or NTRIPLES}"
    mapping_path = bundled_mapping_path(__file__, mapping_name)
    export_triples(
        spark,
        query,
        folder,
        mapping_path,
        rdf_format,
        mode="overwrite",
        compression=compression,
    )
    return folder
