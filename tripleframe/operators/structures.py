"""Flatten RDF's built-in structures into rows. Each is scoped to one source; graphs are ignored."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    substr,
    when,
)

from tripleframe.functions.escapes import matches_fully
from tripleframe.functions.terms import (
    fingerprint,
    has_predicate,
    is_blank,
    is_iri,
    node_id,
    node_iri,
    is_type_assertion,
)
from tripleframe.model import BLANK, IRI, TRIPLE_COLUMNS
from tripleframe.operators.chains import Chains
from tripleframe.operators.joins import splittable_join
from tripleframe.operators.traversal import find_reachable_nodes
from tripleframe.storage import materialize, release
from tripleframe.vocabulary import RDF, RDF_FIRST, RDF_NIL, RDF_REST


class Collections(NamedTuple):
    items: DataFrame
    invalid_heads: DataFrame


def collapse_reifications(statements: DataFrame) -> DataFrame:
    """Return one row per ``rdf:Statement`` node, with the triple it reifies.

    ``asserted`` is true if the same source also contains that triple. Each ``stated_*`` column is
    null unless the node has exactly one distinct value for it.
    """
    is_reification = is_type_assertion(RDF + "Statement")
    stated_columns = [f"stated_{position}" for position in TRIPLE_COLUMNS]
    stated_values = (
        _unique_value(RDF + name, col("object")).alias(f"stated_{name}")
        for name in TRIPLE_COLUMNS
    )
    reifications = materialize(
        statements.filter(
            is_reification | has_predicate(*(RDF + name for name in TRIPLE_COLUMNS))
        )
        .groupBy(
            "source",
            col("subject").alias("node"),
            col("subject_kind").alias("node_kind"),
        )
        .agg(bool_or(is_reification).alias("typed"), *stated_values)
        .filter("typed")
        .withColumn("claim", fingerprint("source", *stated_columns))
    )
    triple_keys = statements.select(
        fingerprint("source", *TRIPLE_COLUMNS).alias("claim")
    )
    matched_keys = splittable_join(
        triple_keys, reifications.select("claim"), ["claim"], "left_semi"
    ).distinct()
    joined = splittable_join(
        reifications, matched_keys.withColumn("found", lit(1)), ["claim"], "left"
    )
    is_asserted = col("found").isNotNull().alias("asserted")
    return joined.select("source", "node", "node_kind", *stated_columns, is_asserted)


def flatten_containers(statements: DataFrame) -> DataFrame:
    """Return one row per member of each ``rdf:_n`` container, with the container's type.

    A container is ``complete`` if its positions are 1 to n, each with one distinct member.
    """
    key = ["source", "container", "container_kind"]
    rows = statements.withColumnsRenamed(
        {"subject": "container", "subject_kind": "container_kind"}
    )
    suffix = substr("predicate", lit(len(RDF) + 2))
    is_numbered = matches_fully(suffix, r"[1-9]\d{0,8}")
    is_membership = col("predicate").startswith(RDF + "_") & is_numbered
    is_type = is_type_assertion(RDF + "Alt", RDF + "Bag", RDF + "Seq")
    position = when(is_membership, suffix.cast("int")).alias("position")
    container_rows = materialize(
        rows.filter(is_membership | is_type).select(*key, position, "object").distinct()
    )
    type_name = when(col("position").isNull(), substr("object", lit(len(RDF) + 1)))
    max_position = F.max("position")
    containers = container_rows.groupBy(*key).agg(
        F.min(type_name).alias("container_type"),
        (
            (count("position") == max_position)
            & (count_distinct("position") == max_position)
        ).alias("complete"),
    )
    members = container_rows.filter("position IS NOT NULL").withColumnRenamed(
        "object", "member"
    )
    return splittable_join(members, containers, key)


def flatten_lists(statements: DataFrame) -> Collections:
    """Return one row per item of each well-formed RDF list, plus the heads of malformed lists.

    A head is a blank list cell referenced by a predicate other than ``rdf:rest``. A list is
    well-formed if every cell has exactly one ``rdf:first`` and one ``rdf:rest`` value, and the last
    cell points to ``rdf:nil``.
    """
    item = _unique_value(RDF_FIRST, struct("object", "object_kind"))
    rest = _unique_value(
        RDF_REST, struct("object", "object_kind", node_id("object").alias("node"))
    )
    cells = materialize(
        statements.filter(has_predicate(RDF_FIRST, RDF_REST) & is_blank("subject"))
        .groupBy(node_id("subject").alias("node"))
        .agg(item.alias("item"), when(item.isNotNull(), rest).alias("rest"))
    )
    heads = materialize(
        statements.filter(is_blank("object") & ~has_predicate(RDF_REST))
        .select(node_id("object").alias("node"), "source", col("object").alias("head"))
        .distinct()
        .join(cells, "node", "left_semi")
    )
    links = cells.filter(col("rest.object_kind") == BLANK).selectExpr(
        "node", "rest.node AS next"
    )
    is_last = (col("rest.object") == RDF_NIL) & (col("rest.object_kind") == IRI)
    with Chains(links) as chains:
        positions = chains.walk(heads)
    list_items = materialize(
        splittable_join(positions, cells, ["node"]).select(
            "source",
            "head",
            "position",
            col("item.object").alias("item"),
            col("item.object_kind").alias("item_kind"),
            is_last.alias("is_last"),
        )
    )
    release(positions, cells)
    key = ["source", "head"]
    valid_heads = list_items.filter("is_last").select(*key)
    return Collections(
        items=splittable_join(
            list_items.drop("is_last"), valid_heads, key, "left_semi"
        ),
        invalid_heads=heads.select(*key).join(valid_heads, key, "left_anti"),
    )


def describe_subjects(statements: DataFrame) -> DataFrame:
    """Return each IRI subject as ``entity``, with its statements and its nested blank nodes' too.

    Most blank nodes have a single parent and belong to the same entities as it does, so those
    chains are resolved directly to their root. Only nodes with several parents need a graph search.
    """
    edges = materialize(
        statements.filter(is_blank("object"))
        .select(node_id("object").alias("node"), node_id("subject").alias("parent"))
        .filter("node <> parent")
        .distinct()
    )
    parents = edges.groupBy("node").agg(
        F.min("parent").alias("next"), count("*").alias("count")
    )
    with Chains(parents.filter("count = 1").drop("count")) as chains:
        roots = chains.ends()

    def resolve_to_root(df: DataFrame) -> DataFrame:
        joined = splittable_join(df, roots, ["node"], "left")
        return joined.withColumn("node", coalesce("end", "node")).drop("end")

    multi_parent_edges = splittable_join(
        edges, parents.filter("count > 1"), ["node"], "left_semi"
    )
    root_edges = materialize(
        resolve_to_root(multi_parent_edges.toDF("child", "node")).toDF("start", "end")
    )
    release(edges)
    seeds = root_edges.select(
        node_iri(col("start")).alias("origin"), col("end").alias("node")
    )
    owners = find_reachable_nodes(seeds.filter("origin IS NOT NULL"), root_edges)

    columns = ("source", *TRIPLE_COLUMNS)
    node = node_id("subject").alias("node")
    nested = statements.filter(is_blank("subject")).select(node, *columns)
    entity = coalesce(node_iri(col("node")), "origin").alias("entity")
    return (
        splittable_join(resolve_to_root(nested), owners, ["node"], "left")
        .select(entity, *columns)
        .filter("entity IS NOT NULL")
        .union(statements.filter(is_iri("subject")).select("subject", *columns))
    )


def _unique_value(predicate: str, value: Column) -> Column:
    """Aggregate to the group's value for ``predicate``, or null if it is missing or not unique."""
    values = when(has_predicate(predicate), value)
    return when(F.min(values) == F.max(values), F.min(values))
