"""Canonical blank node labels, and digests that are equal if and only if graphs are isomorphic.

Labelling uses colour refinement: a blank node's colour is a hash of the statements it appears in,
refined with its neighbours' colours. Two passes, implemented as joins, distinguish all nodes in
most documents. Lists and other chains of equal items would need one pass per item, so they are
hashed with pointer doubling instead. Nodes that remain tied are symmetric or nearly so. They are
grouped into connected components, and ties are broken per component: by pointer doubling for a
large cycle, otherwise by a search within a single task.
"""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    count_distinct,
    expr,
    get,
    lit,
    nullif,
    posexplode,
    sha2,
    size,
    struct,
    substring,
    when,
)

from tripleframe.functions.terms import fingerprint, is_blank, normalized_literal
from tripleframe.model import LITERAL_COLUMNS, NODE_POSITIONS, TERM_COLUMNS
from tripleframe.operators.joins import splittable_join
from tripleframe.operators.ordering import add_row_number
from tripleframe.operators.symmetry import break_ties
from tripleframe.operators.traversal import connected_components
from tripleframe.sources.documents import ReadOptions, parse_documents
from tripleframe.storage import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
    release,
)

_READ_OPTIONS = ReadOptions(prefix_expansion=True, distinct_labels=True)
_PART_SCHEMA = "file_id long, part string, form string, node string, colour string"
_NODE_COLUMNS = [f"{position}_node" for position in NODE_POSITIONS]
_COLOUR_COLUMNS = [f"{position}_colour" for position in NODE_POSITIONS]


def document_digests(documents: DataFrame) -> DataFrame:
    """Return the ``digest`` and count of distinct ``statements`` for each parseable file.

    ``first_file_id`` is the smallest ID among the files with the same digest.
    """
    digests = materialize_with_cleanup(_compute_digests, documents)
    first_files = digests.groupBy("digest").agg(F.min("file_id").alias("first_file_id"))
    return splittable_join(digests, first_files, ["digest"]).select(
        *digests.columns, "first_file_id"
    )


def _compute_digests(documents: DataFrame) -> DataFrame:
    parsed = parse_documents(
        documents.select("file_id", "path", "content"), _READ_OPTIONS
    )
    records = materialize(parsed.filter("error IS NULL"))
    canonical = canonical_statements(records.filter("is_statement"))
    summaries = canonical.groupBy("file_id").agg(
        count("*").alias("statements"),
        _multiset_hash(F.hex(fingerprint(*TERM_COLUMNS))).alias("digest"),
    )
    return (
        records.filter("NOT is_statement")
        .select("file_id", "path")
        .join(summaries, "file_id", "left")
        .fillna({"statements": 0, "digest": sha256().hexdigest()})
    )


def canonical_statements(statements: DataFrame) -> DataFrame:
    """Deduplicate statements per ``file_id`` and assign canonical blank node labels.

    Labels depend only on the file's graph. Language tags are lowercased and ``xsd:string`` is
    dropped, since neither change affects RDF semantics.
    """
    normalized = statements.withColumns(normalized_literal())
    distinct = normalized.select("file_id", *TERM_COLUMNS).distinct()
    ground_terms = (
        when(~is_blank(position), col(position)) for position in NODE_POSITIONS
    )
    shape = F.hex(
        fingerprint(*ground_terms, "predicate", *LITERAL_COLUMNS, "object_kind")
    )
    node_ids = {
        node: when(is_blank(position), concat_ws(" ", "file_id", position))
        for node, position in zip(_NODE_COLUMNS, NODE_POSITIONS)
    }
    linked = materialize(
        distinct.filter(is_blank(*NODE_POSITIONS)).withColumns(
            {"shape": shape, **node_ids}
        )
    )

    initial_colours = {
        colour: when(is_blank(p), "")
        for colour, p in zip(_COLOUR_COLUMNS, NODE_POSITIONS)
    }
    colours = materialize(_recolour(linked.withColumns(initial_colours)))
    for step in (
        _refine_colours,
        _recolour_by_chain_hash,
        _refine_colours,
        _break_symmetry,
    ):
        previous = colours
        colours = materialize(step(linked, colours))
        release(previous)
    canonical_labels = {
        position: coalesce(concat(lit("c"), colour), position)
        for colour, position in zip(_COLOUR_COLUMNS, NODE_POSITIONS)
    }
    relabelled = (
        _with_colours(linked, colours)
        .withColumns(canonical_labels)
        .select(*distinct.columns)
    )
    return distinct.filter(~is_blank(*NODE_POSITIONS)).union(relabelled)


def _with_colours(linked: DataFrame, colours: DataFrame) -> DataFrame:
    """Join ``colours`` on each node position, prefixing its columns (e.g. ``subject_colour``)."""
    for position, node in zip(NODE_POSITIONS, _NODE_COLUMNS):
        prefixed = colours.toDF(*(f"{position}_{name}" for name in colours.columns))
        # Use the shape hash as the join key for non-blank terms to avoid skew on null keys.
        join_key = coalesce(node, "shape").alias(f"{position}_key")
        lookup = prefixed.withColumnRenamed(node, f"{position}_key")
        linked = splittable_join(
            linked.select("*", join_key), lookup, [f"{position}_key"], "left"
        )
    return linked


def _refine_colours(linked: DataFrame, colours: DataFrame) -> DataFrame:
    return _recolour(_with_colours(linked, colours))


def _recolour(coloured: DataFrame) -> DataFrame:
    """Compute each blank node's new colour by hashing its statements and its position in each."""
    signature = F.hex(
        fingerprint(col("position").cast("string"), "shape", *_COLOUR_COLUMNS)
    )
    return (
        coloured.select(
            "*", posexplode(array(*_NODE_COLUMNS)).alias("position", "node")
        )
        .filter("node IS NOT NULL")
        .groupBy("file_id", "node")
        .agg(_multiset_hash(signature).alias("colour"))
    )


def _flag_ties(colours: DataFrame) -> DataFrame:
    ties = colours.groupBy("file_id", "colour").agg((count("*") > 1).alias("tied"))
    return splittable_join(colours, ties, ["file_id", "colour"])


def _recolour_by_chain_hash(linked: DataFrame, colours: DataFrame) -> DataFrame:
    """Recolour tied nodes by hashing their successors along each non-branching predicate.

    Each pointer holds the hash of a chain segment and absorbs the next segment on every pass. In
    a cycle, it stops once it spans at least as many links as its document has pointers.
    """
    links = (
        _with_colours(linked, _flag_ties(colours))
        .filter("subject_tied AND object_node IS NOT NULL")
        .groupBy("file_id", "shape", col("subject_node").alias("node"))
        .agg(F.min("object_node"), F.min("object_colour"), count("*"))
        .toDF("file_id", "shape", "node", "next", "stretch", "branches")
        .filter("branches = 1")
        .drop("branches")
    )
    links = materialize(links)
    pointers = splittable_join(links, links.groupBy("file_id").count(), ["file_id"])
    span, active = 1, True
    while active:
        successors = pointers.selectExpr(
            "shape", "node AS next", "next AS beyond", "stretch AS more"
        )
        joined = splittable_join(
            pointers.dropna(subset="next"), successors, ["shape", "next"], "left"
        )
        doubled = joined.withColumns(
            {
                "stretch": F.hex(fingerprint("stretch", "more")),
                "next": when(col("count") > 2 * span, col("beyond")),
            }
        )
        finished = pointers.filter("next IS NULL")
        previous, span = pointers, 2 * span
        pointers, (active,) = materialize_with_metrics(
            finished.union(doubled.select(*finished.columns)), count("next")
        )
        release(previous, links)
    chain_hashes = pointers.groupBy("node").agg(
        _multiset_hash(F.hex(fingerprint("shape", "stretch")))
    )
    recoloured = colours.join(chain_hashes.toDF("node", "chains"), "node", "left")
    colour = F.hex(fingerprint("colour", "chains"))
    return recoloured.select("file_id", "node", colour.alias("colour"))


def _break_symmetry(linked: DataFrame, colours: DataFrame) -> DataFrame:
    """Assign each node a unique colour. Components with the same form are interchangeable."""
    flagged = _flag_ties(colours)
    tied_nodes = (
        when(col(f"{p}_tied"), col(node))
        for p, node in zip(NODE_POSITIONS, _NODE_COLUMNS)
    )
    tied_statements = materialize(
        _with_colours(linked, flagged)
        .withColumn("tied", array_compact(array(*tied_nodes)))
        .select("file_id", "shape", *_NODE_COLUMNS, *_COLOUR_COLUMNS, "tied")
        .filter("size(tied) > 0")
        .withColumn("node", col("tied")[0])
    )
    components = connected_components(
        tied_statements.selectExpr("node AS start", "explode(tied) AS end")
    )
    component_rows = materialize(
        tied_statements.join(components.withColumnRenamed("smallest", "part"), "node")
    )
    cycles = _canonicalize_cycles(component_rows)
    resolved = materialize(
        splittable_join(
            component_rows,
            cycles.filter("node = part").select("part"),
            ["part"],
            "left_anti",
        )
        .groupBy("file_id", "part")
        .applyInArrow(_break_part, _PART_SCHEMA)
        .unionByName(cycles)
    )
    forms = resolved.selectExpr(
        "concat_ws(' ', file_id, form) AS alike", "part"
    ).distinct()
    copy_numbers = add_row_number(forms, "alike", ["part"], "copy")
    colour = F.hex(fingerprint("form", col("copy").cast("string"), "colour"))
    unique_colours = splittable_join(resolved, copy_numbers, ["part"]).select(
        "file_id", "node", colour
    )
    release(tied_statements, component_rows)
    return (
        flagged.filter("NOT tied")
        .select("file_id", "node", "colour")
        .union(unique_colours)
    )


def _cycle_pointers(component_rows: DataFrame) -> DataFrame:
    """Return the nodes of cycle components, where each node has one distinct ``next`` node.

    ``stretch`` is a hash of the statements in which the node is the first tied node.
    """
    successor = nullif(get("tied", 1), col("node"))
    signature = F.hex(
        fingerprint("shape", *_COLOUR_COLUMNS, successor.isNull().cast("string"))
    )
    pointers = component_rows.groupBy("file_id", "part", "size", "node").agg(
        when(
            (F.min(successor) == F.max(successor)) & (F.max(size("tied")) == 2),
            F.min(successor),
        ),
        _multiset_hash(signature),
    )
    pointers = pointers.toDF("file_id", "part", "size", "node", "next", "stretch")
    target_counts = pointers.groupBy("part", "size").agg(
        count_distinct("next").alias("targets")
    )
    return splittable_join(
        pointers, target_counts.filter("targets = size").select("part"), ["part"]
    )


def _canonicalize_cycles(component_rows: DataFrame) -> DataFrame:
    """Compute each cycle's canonical form and number its nodes from the minimal rotation.

    Pointers double until they span the cycle, recording their ``distance`` to the node that
    identifies the component. Rotations with equal hashes are symmetries, so any can come first.
    """
    pointers, (max_size,) = materialize_with_metrics(
        _cycle_pointers(component_rows).withColumn(
            "distance", expr("if(node = part, 0L, NULL)")
        ),
        F.max("size"),
    )
    span = 1
    while span < (max_size or 0):
        successors = pointers.selectExpr(
            "node AS next", "struct(next, stretch, distance) AS onward"
        )
        extended_hash = F.hex(fingerprint("stretch", col("onward.stretch")))
        doubled = pointers.join(successors, "next").withColumns(
            {
                "next": col("onward.next"),
                "stretch": when(col("size") > span, extended_hash).otherwise(
                    col("stretch")
                ),
                "distance": coalesce("distance", col("onward.distance") + span),
            }
        )
        previous = pointers
        pointers = materialize(doubled.drop("onward"))
        span = 2 * span
        release(previous)
    min_rotations = pointers.groupBy("part").agg(
        F.min(struct("stretch", "distance")).alias("first")
    )
    form = concat_ws(" ", "size", "first.stretch").alias("form")
    colour = expr("string(pmod(first.distance - distance, size)) AS colour")
    joined = splittable_join(pointers, min_rotations, ["part"])
    return joined.select("file_id", "part", form, "node", colour)


def _break_part(part: pa.Table) -> pa.Table:
    statements, colours = set(), {}
    for row in part.to_pylist():
        statements.add((row["shape"], tuple(row[node] for node in _NODE_COLUMNS)))
        colours |= {
            row[node]: row[colour]
            for node, colour in zip(_NODE_COLUMNS, _COLOUR_COLUMNS)
            if row[node]
        }
    tied_nodes = set(part["tied"].combine_chunks().flatten().to_pylist())
    form, colours = break_ties(statements, colours, tied_nodes)
    shared_fields = {name: part[name][0].as_py() for name in ("file_id", "part")} | {
        "form": form
    }
    return pa.Table.from_pylist(
        [shared_fields | {"node": n, "colour": colours[n]} for n in tied_nodes]
    )


def _multiset_hash(hex_hash: Column) -> Column:
    """Aggregate a multiset of hashes into one hash. Summing makes it order-independent."""
    limbs = (conv(substring(hex_hash, start, 16), 16, 10) for start in (1, 17, 33, 49))
    return sha2(
        concat_ws(" ", *(F.sum(limb.cast("decimal(28,0)")) for limb in limbs)), 256
    )
