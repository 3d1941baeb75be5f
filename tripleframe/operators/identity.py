"""Entity resolution: treat IRIs transitively connected by ``owl:sameAs`` as one entity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, when

from tripleframe.functions.terms import blank_scope, has_predicate, is_iri
from tripleframe.operators.joins import splittable_join
from tripleframe.operators.normalize import MERGED_KEY
from tripleframe.operators.patterns import links
from tripleframe.operators.traversal import connected_components
from tripleframe.storage import materialize
from tripleframe.vocabulary import OWL_SAME_AS


def identity_clusters(statements: DataFrame) -> DataFrame:
    """Return each linked ``entity`` with its ``canonical`` (smallest) IRI and ``cluster_size``."""
    components = connected_components(links(statements, OWL_SAME_AS))
    return components.toDF("entity", "canonical", "cluster_size")


def merge_equivalent_entities(statements: DataFrame) -> DataFrame:
    """Rewrite subjects and objects to their canonical IRIs, then deduplicate the statements.

    Drops ``owl:sameAs`` links and graph names. ``copies`` counts the input rows per statement.
    """
    clusters = identity_clusters(statements)
    aliases = materialize(
        clusters.filter("entity <> canonical").select("entity", "canonical")
    )
    rows = statements.filter(~has_predicate(OWL_SAME_AS))
    rows = rows.withColumn("scope", blank_scope("subject", "object")).select(
        *MERGED_KEY
    )
    for position in ("subject", "object"):
        joined = splittable_join(
            rows, aliases.toDF(position, "canonical"), [position], "left"
        )
        rewritten = coalesce(when(is_iri(position), col("canonical")), position)
        rows = joined.withColumn(position, rewritten).drop("canonical")
    return rows.groupBy(*MERGED_KEY).agg(count("*").alias("copies"))
