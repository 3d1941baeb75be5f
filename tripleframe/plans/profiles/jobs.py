"""Statistics and data quality checks over the store and the dumps."""

from pyspark.sql import DataFrame, SparkSession

from tripleframe.operators import profiles, quality, sketches
from tripleframe.plans.tables import read_dump_statements, read_table


def profile_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each named graph's size, resources, vocabulary and sources."""
    return profiles.graph_profile(read_table(spark, data_dir, "quads"))


def profile_dump_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile predicates and their objects directly from the raw dump lines."""
    return profiles.predicate_profile(read_dump_statements(spark, data_dir))


def profile_class_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's observed schema: the pairs of classes linked by each predicate."""
    return profiles.class_links(read_table(spark, data_dir, "quads"))


def profile_predicate_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subjects by predicate set (characteristic set) to find implicit table schemas."""
    return profiles.predicate_sets(read_table(spark, data_dir, "quads"))


def check_dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links to resources that are not described in the store."""
    return quality.find_dangling_links(read_table(spark, data_dir, "quads"))


def check_ontology_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations of the ontology's functional property, datatype and link constraints."""
    ontology = read_table(spark, data_dir, "ontology")
    return quality.find_ontology_violations(
        read_table(spark, data_dir, "quads"), ontology
    )


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct subjects and objects per predicate."""
    return sketches.estimate_distinct_terms(read_table(spark, data_dir, "quads"))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter IRIs (at least 0.1% of all occurrences) that will skew joins."""
    return sketches.find_frequent_terms(
        read_table(spark, data_dir, "quads"), share=0.001
    )


def approx_literal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each predicate's numeric literals."""
    return sketches.estimate_literal_quantiles(read_table(spark, data_dir, "quads"))


def approx_graph_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find named graphs with many resources in common, such as mirrors or merge candidates."""
    return sketches.estimate_graph_overlap(
        read_table(spark, data_dir, "quads"), wanted=0.08, tolerance=0.03
    )
