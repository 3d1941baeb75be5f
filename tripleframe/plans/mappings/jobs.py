"""Map the staff tables to statements. Each job runs a bundled R2RML mapping file."""

from pyspark.sql import DataFrame, SparkSession

from tripleframe.mapping.apply import map_rows, map_tables
from tripleframe.mapping.export import load_mapping
from tripleframe.model import LITERAL_COLUMNS, TRIPLE_COLUMNS
from tripleframe.plans.tables import bundled_mapping_path, read_table, register_views

_TYPED_TRIPLE_COLUMNS = (*TRIPLE_COLUMNS, "object_datatype")


def map_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply two triples maps to every booking: one for its employee, one for its department."""
    return _apply_row_mapping(spark, data_dir, "assignments", "staffing").select(
        *_TYPED_TRIPLE_COLUMNS
    )


def map_subject_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one ``rdf:type`` statement per project and class, using only a subject map."""
    return _apply_row_mapping(spark, data_dir, "projects", "project_classes").select(
        *TRIPLE_COLUMNS
    )


def map_predicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the cross product of a map's predicates and objects, and a column-derived predicate."""
    return _apply_row_mapping(spark, data_dir, "employees", "employee_labels").select(
        *TRIPLE_COLUMNS
    )


def map_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an IRI template and a literal template. Only the former percent-encodes its values."""
    statements = _apply_row_mapping(spark, data_dir, "employees", "employee_posts")
    return statements.select(*TRIPLE_COLUMNS, "object_kind")


def map_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each employee column to a literal with its SQL type's default format and datatype."""
    return _apply_row_mapping(spark, data_dir, "employees", "employee_columns").select(
        *_TYPED_TRIPLE_COLUMNS
    )


def map_natural_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map numbers, dates and binary values losslessly to canonical XSD literals."""
    return _apply_row_mapping(
        spark, data_dir, "employees", "employee_values", natural=True
    ).select(*_TYPED_TRIPLE_COLUMNS)


def map_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit constant terms for every project, including one catalogue that lists all projects."""
    statements = _apply_row_mapping(spark, data_dir, "projects", "project_catalog")
    return statements.select(*TRIPLE_COLUMNS, *LITERAL_COLUMNS, "object_kind")


def map_term_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map columns to IRIs, tagged and typed literals, and blank nodes (in ``blank_label``)."""
    return _apply_row_mapping(
        spark, data_dir, "employees", "employee_terms"
    ).selectExpr(
        "subject",
        "predicate",
        "if(object_kind = 'bnode', NULL, object) AS object",
        *LITERAL_COLUMNS,
        "object_kind",
        "if(object_kind = 'bnode', object, NULL) AS blank_label",
    )


def map_named_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each statement once per graph named by its subject map or predicate-object map."""
    statements = _apply_row_mapping(spark, data_dir, "employees", "employee_graphs")
    return statements.select("graph", *TRIPLE_COLUMNS)


def map_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map incomplete bookings, dropping only the statements that use a null or unknown column."""
    return _apply_row_mapping(spark, data_dir, "assignments", "bookings").select(
        *TRIPLE_COLUMNS
    )


def map_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a full mapping in which each triples map reads its own logical table."""
    statements = _apply_table_mapping(
        spark, data_dir, "directory", "employees", "departments", "projects"
    )
    return statements.select(*TRIPLE_COLUMNS)


def map_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map booking totals per employee, using a SQL query embedded in the mapping."""
    statements = _apply_table_mapping(
        spark, data_dir, "booking_totals", "assignments", "employees"
    )
    return statements.select(*_TYPED_TRIPLE_COLUMNS)


def map_parent_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each booking's employee to all matching projects, joining on department and code."""
    statements = _apply_table_mapping(
        spark, data_dir, "project_work", "assignments", "projects"
    )
    return statements.select(*TRIPLE_COLUMNS)


def map_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link employees to their managers with a self-join, and to their pay band without a join."""
    return _apply_table_mapping(spark, data_dir, "reporting_lines", "employees").select(
        *TRIPLE_COLUMNS
    )


def _apply_row_mapping(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    mapping_name: str,
    natural: bool = False,
) -> DataFrame:
    mapping = load_mapping(spark, bundled_mapping_path(__file__, mapping_name))
    return map_rows(read_table(spark, data_dir, table_name), mapping, natural)


def _apply_table_mapping(
    spark: SparkSession, data_dir: str, mapping_name: str, *table_names: str
) -> DataFrame:
    register_views(spark, data_dir, *table_names)
    return map_tables(
        spark, load_mapping(spark, bundled_mapping_path(__file__, mapping_name))
    )
