"""Group near duplicates with an exact Jaccard join on word shingles, using signature trees.

1. Documents with identical shingle sets are deduplicated into one set.
2. A range sort co-locates similar sets, which are split into signature trees of bounded size. Each
   tree is self-joined.
3. Two trees can contain a similar pair only if they share a prefix shingle. The trees that share a
   shingle are first joined with one *pivot* tree, which connects most groups at linear cost.
4. The remaining tree pairs are joined only if they could still connect two components.

No edge that affects the components is missed, and no task holds more than two trees at once.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)

from tripleframe.llm.frames import (
    KEY_COLUMNS,
    select_kept_rows,
    key_columns,
    select_keyed_texts,
    transform_partitions,
)
from tripleframe.llm.shingles import shingle_profiles
from tripleframe.llm.signature_trees import TreeEntry, TreeJoin
from tripleframe.operators.joins import (
    many_to_many_join,
    splittable_join,
    repartition_for_compute,
)
from tripleframe.operators.traversal import connected_components
from tripleframe.storage import materialize, materialize_with_count, release

MAX_SETS_PER_TREE = 128

_MAX_TREE_BYTES = 2**20
_PAIR_COLUMNS = ["left", "right"]


def find_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    tree_sets: int = MAX_SETS_PER_TREE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

    A document's shingles are its distinct sequences of ``width`` words, with ASCII letters
    lowercased. A shorter text is a single shingle. Two documents match if their Jaccard similarity
    is at least ``threshold``, and each connected component is identified by its smallest ``doc_id``.

    A text that is null or has no words has no shingles and matches nothing. Duplicate rows each
    produce an output row. ``component_id`` is null only if every ``doc_id`` in the component is null.
    Other columns are ignored, texts are never truncated, and empty input returns no rows.
    """
    components = _assign_components(documents, width, threshold, tree_sets)
    return splittable_join(
        documents.select(*key_columns()), components, KEY_COLUMNS
    ).select(
        "doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``find_near_duplicates`` component, as is."""
    components = _assign_components(documents, width, threshold, MAX_SETS_PER_TREE)
    row_components = splittable_join(
        documents.select(*key_columns()), components, KEY_COLUMNS
    )
    deduplicated_df = select_kept_rows(
        documents,
        row_components.withColumn("kept", col("first") == _representative_sort_key()),
    )
    release(components)
    return deduplicated_df


def _assign_components(
    documents: DataFrame, width: int, threshold: float, tree_sets: int
) -> DataFrame:
    """Return each distinct document with its component's representative (``first``) and size."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(str(threshold))
    profiles = materialize(
        shingle_profiles(select_keyed_texts(documents), width, min_similarity)
    )
    forest = materialize(
        _build_forest(profiles.dropna(subset="profile"), min_similarity, tree_sets)
    )
    leader_components = _connect_trees(forest, min_similarity)

    shingle_sets = _with_component(
        forest.select("set_id", "first", "rows", "leader"), leader_components
    )
    component_aggs = F.min("first").alias("first"), F.sum("rows").alias(
        "component_size"
    )
    set_components = splittable_join(
        shingle_sets.select("set_id", "component"),
        shingle_sets.groupBy("component").agg(*component_aggs),
        ["component"],
    )
    document_cols = [*KEY_COLUMNS, "doc_id", "n_shingles"]
    document_sets = profiles.select(*document_cols, "profile.set_id")
    assigned_df = splittable_join(document_sets, set_components, ["set_id"]).select(
        *document_cols, "first", "component_size"
    )
    no_shingles_df = document_sets.filter("set_id IS NULL").select(
        *document_cols, _representative_sort_key(), lit(1)
    )
    components = materialize(assigned_df.union(no_shingles_df))
    release(profiles, forest, leader_components)
    return components


def _representative_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "_tag")


def _build_forest(
    profiles: DataFrame, threshold: Fraction, tree_sets: int
) -> DataFrame:
    """Assign each distinct set a ``tree`` and the ``leader`` of its component within that tree."""
    shingle_sets = (
        profiles.groupBy(col("profile.set_id").alias("same_set"))
        .agg(
            first("n_shingles").alias("size"),
            first("profile").alias("profile"),
            F.min(_representative_sort_key()).alias("first"),
            F.sum("rows").alias("rows"),
        )
        .select("size", "first", "rows", "profile.*")
        .orderBy("min_hash", "max_hash", "private_share", "set_id")
    )
    passthrough_cols = [
        "size",
        "shared",
        "set_id",
        "first",
        "rows",
        "prefix",
        "n_leading",
        "private_share",
    ]
    schema = f"tree long, leader long, {shingle_sets.select(*passthrough_cols).schema.toNullable().toDDL()}"
    # The sort is a total order, so a retried task assigns the same IDs.
    indexed_sets = shingle_sets.select(
        "min_hash", monotonically_increasing_id(), *passthrough_cols
    )
    join_partition = partial(
        _join_within_trees, threshold=threshold, tree_sets=tree_sets
    )
    return transform_partitions(indexed_sets, join_partition, schema)


def _join_within_trees(
    rows: Iterator[tuple], threshold: Fraction, tree_sets: int
) -> Iterator[tuple]:
    for _, bucket in groupby(rows, itemgetter(0)):
        for tree in _split_into_trees((row[1:] for row in bucket), tree_sets):
            leaders = [row[0] for row in tree]
            if len(tree) > 1:
                self_join = TreeJoin(
                    threshold, [TreeEntry(*row[:3]) for row in tree]
                ).within()
                leaders = map(self_join.leader, leaders)
            for leader, row in zip(leaders, tree):
                yield tree[0][0], leader, *row[1:]


def _split_into_trees(rows: Iterator[tuple], tree_sets: int) -> Iterator[list[tuple]]:
    tree, tree_bytes = [], 0
    for row in rows:
        if len(tree) >= tree_sets or tree_bytes >= _MAX_TREE_BYTES:
            yield tree
            tree, tree_bytes = [], 0
        tree.append(row)
        tree_bytes += len(TreeEntry(*row[:3]).shared)
    yield tree


def _connect_trees(forest: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``component`` of each ``leader`` that has an edge to another tree."""
    postings = forest.selectExpr(
        "*", "posexplode(prefix) AS (place, shingle)"
    ).selectExpr(
        "shingle", "tree", "leader", "private_share", "place < n_leading AS leads"
    )
    # Pivot on the set with the smallest share of unique shingles: it is most likely the original.
    pivots = (
        postings.groupBy("shingle")
        .agg(
            min_by("tree", "private_share").alias("pivot"),
            expr("min(tree) < max(tree) AND bool_or(leads) AS crosses"),
        )
        .filter("crosses")
    )
    cross_tree_postings = materialize(
        splittable_join(postings.drop("private_share"), pivots, ["shingle"])
    )
    pivot_pairs = _distinct_pairs(cross_tree_postings, "tree", "pivot")
    edges = materialize(_join_between_trees(pivot_pairs, forest, threshold))
    leader_components = _leader_components(edges)

    shingle_trees = materialize(
        _find_cross_component_shingles(
            _with_component(cross_tree_postings, leader_components)
        )
    )
    remaining_pairs, count = materialize_with_count(
        _candidate_tree_pairs(shingle_trees).subtract(pivot_pairs)
    )
    if count:
        new_edges, count = materialize_with_count(
            _join_between_trees(remaining_pairs, forest, threshold)
        )
        if count:
            release(leader_components)
            leader_components = _leader_components(edges.union(new_edges))
        release(new_edges)
    release(cross_tree_postings, edges, shingle_trees, remaining_pairs)
    return leader_components


def _find_cross_component_shingles(postings: DataFrame) -> DataFrame:
    """List the trees of each shingle that spans several components, flagging the most common label.

    A tree's ``label`` is the component of its sets that contain the shingle, or a value unique to
    the tree if those sets are in different components.
    """
    shingle_trees = postings.groupBy("shingle", "tree").agg(
        bool_or("leads").alias("leads"),
        expr("if(min(component) = max(component), min(component), ~tree) AS label"),
    )
    majority_labels = (
        shingle_trees.groupBy("shingle", "label")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "label"))["label"].alias("most"),
            F.count("*").alias("labels"),
        )
        .filter("labels > 1")
    )
    cross_component_df = splittable_join(shingle_trees, majority_labels, ["shingle"])
    return cross_component_df.selectExpr(
        *shingle_trees.columns, "label = most AS major"
    )


def _candidate_tree_pairs(shingle_trees: DataFrame) -> DataFrame:
    """Return the pairs of trees that share a shingle but have different labels.

    Trees with the majority label are never joined with each other.
    """
    partners = shingle_trees.selectExpr(
        "shingle",
        "tree AS partner",
        "label AS partner_label",
        "explode(if(major, array(false), array(false, true))) AS major",
    )
    joined_df = many_to_many_join(
        shingle_trees.filter("leads"), partners, ["shingle", "major"]
    )
    return _distinct_pairs(
        joined_df.filter("label <> partner_label"), "tree", "partner"
    )


def _distinct_pairs(df: DataFrame, *tree_cols: str) -> DataFrame:
    ordered_pairs = df.select(least(*tree_cols), greatest(*tree_cols)).toDF(
        *_PAIR_COLUMNS
    )
    return ordered_pairs.filter(col("left") < col("right")).distinct()


def _join_between_trees(
    pairs: DataFrame, forest: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find the edges between leaders by running a dual-tree traversal on each pair of trees."""

    def traverse_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, pair in groupby(rows, itemgetter(0, 1)):
            trees = [
                [TreeEntry(*row[3:]) for row in tree]
                for _, tree in groupby(pair, itemgetter(2))
            ]
            yield from TreeJoin(threshold, *trees).between().links

    entry_cols = ["tree", "leader", "size", "shared"]
    exploded_pairs = pairs.withColumn("tree", explode(array(*_PAIR_COLUMNS)))
    entries = many_to_many_join(
        forest.select(*entry_cols), exploded_pairs, ["tree"]
    ).select(*_PAIR_COLUMNS, *entry_cols)
    sorted_entries = repartition_for_compute(
        entries, *_PAIR_COLUMNS
    ).sortWithinPartitions(*_PAIR_COLUMNS, "tree", "leader", "size")
    return transform_partitions(sorted_entries, traverse_pairs, "start long, end long")


def _leader_components(edges: DataFrame) -> DataFrame:
    components = connected_components(edges)
    return materialize(components.selectExpr("node AS leader", "smallest AS component"))


def _with_component(df: DataFrame, leader_components: DataFrame) -> DataFrame:
    joined_df = splittable_join(df, leader_components, ["leader"], "left")
    return joined_df.withColumn("component", coalesce("component", "leader"))
