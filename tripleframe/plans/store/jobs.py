"""Transform the statement store into tables that are easier to query."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tripleframe.model import IRI, LITERAL, STATEMENT_COLUMNS
from tripleframe.operators import entities, normalize, structures
from tripleframe.operators.dictionary import encode_graph
from tripleframe.operators.entities import Property
from tripleframe.operators.patterns import match_patterns
from tripleframe.plans.tables import EX, KG, read_table
from tripleframe.storage import save_table, scratch_folder
from tripleframe.vocabulary import RDF_TYPE

logger = logging.getLogger(__name__)

_PERSON_CLASSES = [
    EX + name for name in ("Person", "Researcher", "Engineer", "Artist", "Student")
]
_PERSON_PROPERTIES = {
    "name": Property(EX + "name", LITERAL),
    "born": Property(EX + "born", LITERAL),
    "mailbox": Property(EX + "mbox", IRI),
    "employer": Property(EX + "worksFor", IRI),
    "acquaintances": Property(EX + "knows", IRI, count=True),
}


def distinct_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate statements across graphs, with occurrence and source counts for each."""
    return normalize.merge_graphs(read_table(spark, data_dir, "quads"))


def skolemize_blank_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace blank nodes with stable IRIs that are safe to join and write across files."""
    return normalize.skolemize(read_table(spark, data_dir, "quads"), KG).select(
        *STATEMENT_COLUMNS
    )


def cast_typed_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast typed literals to native Spark types, flagging ill-typed values."""
    return normalize.cast_literals(read_table(spark, data_dir, "quads"))


def encode_term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store as a term dictionary and integer statements, and return the dictionary."""
    statements = read_table(spark, data_dir, "quads")
    return encode_graph(statements, scratch_folder(spark, "encoded")).dictionary


def person_property_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a wide table with one row per person."""
    statements = read_table(spark, data_dir, "quads")
    people = entities.property_table(statements, _PERSON_CLASSES, _PERSON_PROPERTIES)
    output_path = scratch_folder(spark, "people")
    return save_table(people.withColumnRenamed("subject", "person"), output_path)


def preferred_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one display label per resource, preferring German, then English, then any other."""
    return entities.select_preferred_labels(
        read_table(spark, data_dir, "quads"), ["de", "en"]
    )


def fuse_functional_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve conflicting values of functional properties by voting across sources."""
    ontology = read_table(spark, data_dir, "ontology")
    return entities.fuse_values(read_table(spark, data_dir, "quads"), ontology)


def enrich_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each employee to a graph entity by email address, and count their works."""
    employees = read_table(spark, data_dir, "employees")
    statements = read_table(spark, data_dir, "quads")
    linked = entities.link_by_mailbox(
        employees, "email", statements, EX + "mbox", EX + "creator"
    )
    return linked.select("empno", "person", "matches", "works")


def match_graph_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles whose author has an employer other than the publisher, with its location."""
    solutions = match_patterns(
        read_table(spark, data_dir, "quads"),
        required=[
            ("?work", RDF_TYPE, EX + "Article"),
            ("?work", EX + "creator", "?author"),
            ("?author", EX + "worksFor", "?organization"),
        ],
        excluded=[("?work", EX + "publisher", "?organization")],
        optional=[("?organization", EX + "locatedIn", "?place")],
    )
    return solutions.select("work", "author", "organization", "place")


def fold_reified_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each reified statement into one row, flagging whether its file also asserts it."""
    return structures.collapse_reifications(read_table(spark, data_dir, "quads"))


def container_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of every RDF container (Bag, Seq, Alt) by position, flagging gaps."""
    return structures.flatten_containers(read_table(spark, data_dir, "quads"))


def unroll_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items of valid RDF lists by position, and write invalid list heads to a report."""
    collections = structures.flatten_lists(read_table(spark, data_dir, "quads"))
    report_path = scratch_folder(spark, "invalid-lists")
    save_table(collections.invalid_heads, report_path)
    logger.info("The heads of cut, forked and circular lists are in %s", report_path)
    return collections.items


def describe_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's statements, including those of its nested blank nodes and lists."""
    return structures.describe_subjects(read_table(spark, data_dir, "quads"))
