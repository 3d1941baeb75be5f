"""Inference, traversal, ranking and graph completion jobs over the statement store.

The machine learning jobs log evaluation metrics for their held-out examples.
"""

from pyspark.sql import DataFrame, SparkSession

from tripleframe.learning.classes import predict_classes
from tripleframe.learning.duplicates import match_and_evaluate
from tripleframe.learning.embeddings import embed_graph
from tripleframe.learning.links import suggest_and_evaluate
from tripleframe.operators.identity import merge_equivalent_entities, identity_clusters
from tripleframe.operators.inference import infer_classes
from tripleframe.operators.patterns import links
from tripleframe.operators.ranking import page_rank, resource_edges
from tripleframe.operators.traversal import distances_from_hub, transitive_closure
from tripleframe.plans.tables import EX, read_table
from tripleframe.storage import save_table, scratch_folder


def infer_rdfs_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer all classes of each resource from the ontology's axioms."""
    ontology = read_table(spark, data_dir, "ontology")
    return infer_classes(read_table(spark, data_dir, "quads"), ontology)


def part_of_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of ``partOf``, so finding ancestors takes a single lookup."""
    edges = links(read_table(spark, data_dir, "quads"), EX + "partOf")
    return transitive_closure(edges).toDF("entity", "ancestor", "hops")


def same_as_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters of equivalent IRIs, each with its canonical IRI."""
    return identity_clusters(read_table(spark, data_dir, "quads"))


def same_as_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the store with every alias replaced by its canonical IRI."""
    consolidated = merge_equivalent_entities(read_table(spark, data_dir, "quads"))
    return save_table(consolidated, scratch_folder(spark, "consolidated"))


def knows_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hop counts from the highest-degree person to everyone reachable via ``knows``."""
    edges = links(read_table(spark, data_dir, "quads"), EX + "knows")
    return distances_from_hub(edges).toDF("person", "hops", "via")


def rank_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every linked resource, for ordering search results."""
    edges = resource_edges(read_table(spark, data_dir, "quads"))
    return page_rank(edges, iterations=20, damping=0.85).toDF("entity", "score")


def predict_entity_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class for every resource with a model trained on the typed resources."""
    return predict_classes(read_table(spark, data_dir, "quads"), EX).rows


def predict_missing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top five missing ``knows`` links for each person."""
    edges = links(read_table(spark, data_dir, "quads"), EX + "knows")
    return suggest_and_evaluate(edges, count=5).rows.withColumnRenamed("node", "person")


def match_duplicate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each named resource's most likely duplicate, training on known identity links."""
    return match_and_evaluate(read_table(spark, data_dir, "quads"), EX + "name").rows


def embed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every linked resource and predicate, for similarity search and graph completion."""
    return embed_graph(read_table(spark, data_dir, "quads")).rows
