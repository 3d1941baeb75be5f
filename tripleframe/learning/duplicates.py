"""Entity resolution: find resources that refer to the same entity under different spellings.

Each entity has several kinds of blocking keys: its normalized name, a name token plus the initials,
the name plus a property value, and so on. Known identity links are used to estimate the precision
of each kind of key at each group size. A pair is scored on all its shared keys, treating each as an
independent probability of a match. Ties go to the entity with the larger IRI.

The result is the same as scoring every pair. Each key has a posting list of entities sorted in
tie-break order, and an entity stops scanning a list once no later entry could beat its best match.
Frequent keys have low weights, so their lists are usually cut short or skipped.

Entities are encoded as integer IDs in IRI order, and their keys are packed into a few bounded
arrays, so scoring a pair shuffles one row instead of one row per key.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    expm1,
    expr,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    xxhash64,
)

from tripleframe.functions.terms import has_predicate, is_blank, is_iri, is_literal
from tripleframe.learning.evaluation import (
    EvaluationResult,
    is_held_out,
    measure_hit_rate,
)
from tripleframe.operators.identity import identity_clusters
from tripleframe.operators.joins import (
    many_to_many_join,
    split_by_bloom_filter,
    splittable_join,
)
from tripleframe.operators.ordering import add_row_number
from tripleframe.operators.patterns import links
from tripleframe.operators.traversal import to_undirected
from tripleframe.storage import (
    materialize,
    materialize_with_count,
    materialize_with_cleanup,
    release,
)
from tripleframe.vocabulary import OWL_SAME_AS

_HELD_OUT_SIXTEENTHS = 3
# Smoothing prior for every estimate: a pseudo-count of entities and the fraction with a duplicate.
_PRIOR_TRIALS = 4
_PRIOR_RATE = 0.1
# Evidence is stored as fixed-point integers so that sums do not depend on aggregation order.
_FIXED_POINT_SCALE = 10**11
_KEY_CLASS_COLUMNS = ["kind", "crowding"]
# Initial posting list scan depth and its growth factor per pass. Neither affects the results.
_INITIAL_DEPTH = 2
_DEPTH_GROWTH = 8
# Approximate number of an entity's keys per array, and the longest list numbered by a single task.
_KEYS_PER_PART = 128
_SHORT_LIST_SIZE = 256

# Accented Latin letters and their unaccented equivalents.
_ACCENTED = "".join(
    c for c in map(chr, range(0xC0, 0x250)) if unicodedata.normalize("NFD", c) != c
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def match_and_evaluate(statements: DataFrame, name: str) -> EvaluationResult:
    """Match entities without the identity links of a ``held_out`` set, and evaluate on that set."""
    entities = materialize(
        _normalize_names(statements, name).select("entity").distinct()
    )
    known = to_undirected(links(statements, OWL_SAME_AS))
    for endpoint in known.columns:
        known = splittable_join(known, entities.toDF(endpoint), [endpoint], "left_semi")
    known = materialize(known.select("start", "end"))
    held_out_flags = [
        is_held_out(col(endpoint), _HELD_OUT_SIXTEENTHS) for endpoint in known.columns
    ]
    test_entities = (
        known.filter(held_out_flags[0])
        .selectExpr("start AS entity", "true AS held_out")
        .distinct()
    )

    matches = find_best_matches(
        statements, name, known.filter(~held_out_flags[0] & ~held_out_flags[1])
    )
    result = materialize(
        entities.join(test_entities, "entity", "left")
        .join(matches, "entity", "left")
        .fillna(False)
    )
    release(entities, known, matches)
    clusters = identity_clusters(statements).select("entity", "canonical")
    test_df = result.filter("held_out").join(clusters, "entity")
    test_df = splittable_join(
        test_df, clusters.toDF("best_match", "found"), ["best_match"], "left"
    )
    return EvaluationResult(
        result,
        measure_hit_rate("Duplicates matched", test_df, expr("canonical = found")),
    )


def find_best_matches(statements: DataFrame, name: str, known: DataFrame) -> DataFrame:
    """Return the ``best_match`` and ``score`` of each ``entity`` with a ``name`` and a shared key.

    ``known`` holds the identity links to train on, in both directions. Identity links in
    ``statements`` are ignored.
    """
    return materialize_with_cleanup(_search_matches, statements, name, known)


def _search_matches(statements: DataFrame, name: str, known: DataFrame) -> DataFrame:
    names = materialize(_name_features(statements, name))
    primary_names = names.groupBy("entity").agg(
        F.min(struct("name", "first")).alias("main")
    )
    entities = materialize(
        primary_names.orderBy("entity").withColumn("id", monotonically_increasing_id())
    )
    ids = entities.select("entity", "id")
    train_links = _remap_columns(known, ids, "start", "end")
    weighted_keys = materialize_with_cleanup(
        _weight_keys, _keys(statements, name, names, entities), train_links
    )
    postings = materialize_with_cleanup(_build_posting_lists, weighted_keys)
    profiles = materialize(_build_profiles(weighted_keys))

    # Another entity always shares the strongest key, so lists with a lower bound can be pruned.
    no_match = expr("struct(strongest AS evidence, -1L AS other) AS best")
    pending = weighted_keys.filter("bound >= strongest").select(
        *postings.drop("place").columns, no_match
    )
    best = pending.select("entity", "best").limit(0)
    unscanned = postings
    depth, remaining = _INITIAL_DEPTH, True
    while remaining:
        previous_dfs = (best, pending)
        within_depth = col("place") <= depth
        best = materialize_with_cleanup(
            _update_best_matches,
            best,
            pending,
            unscanned.filter(within_depth),
            profiles,
        )
        unscanned = postings.filter(~within_depth)
        depth = _DEPTH_GROWTH * depth
        pending, remaining = materialize_with_count(
            _pending_lists(pending, unscanned, best)
        )
        release(*previous_dfs)
    score = -expm1(-col("best.evidence") / _FIXED_POINT_SCALE)
    matches = best.select("entity", "best.other", score).toDF(
        "entity", "best_match", "score"
    )
    return _remap_columns(matches, ids.select("id", "entity"), "entity", "best_match")


def _remap_columns(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Map ``columns`` through an (old, new) lookup table. Unmatched values become null."""
    output_columns = df.columns
    for column in columns:
        joined = splittable_join(df, mapping.toDF(column, "new"), [column], "left")
        df = joined.withColumn(column, col("new")).select(output_columns)
    return df


def _normalize_names(statements: DataFrame, name: str) -> DataFrame:
    name_statements = statements.filter(
        has_predicate(name) & is_iri("subject") & is_literal()
    )
    normalized = lower(translate("object", _ACCENTED, _UNACCENTED))
    words = sort_array(regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]++"), 0))
    return name_statements.select(col("subject").alias("entity"), words.alias("words"))


def _name_features(statements: DataFrame, name: str) -> DataFrame:
    """Return each name's ``words``, plus hashes of them and their ``first`` and ``last`` letters."""

    def hash_letters_at(position: int) -> Column:
        letters = transform("words", lambda word: substring(word, position, 1))
        return xxhash64(sort_array(letters))

    return _normalize_names(statements, name).select(
        "*",
        xxhash64("words").alias("name"),
        hash_letters_at(1).alias("first"),
        hash_letters_at(-1).alias("last"),
    )


def _keys(
    statements: DataFrame, name: str, names: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return the distinct blocking keys per ``entity`` ID, as a ``kind`` and a ``group`` hash."""
    names = splittable_join(names, entities.drop("main"), ["entity"])
    # A typo or abbreviation in one word leaves other words, and usually the outer letters, intact.
    name_keys = names.selectExpr(
        "id",
        """inline(
            array(struct('name' AS kind, name AS key))
            || transform(words, w -> struct('word, initials' AS kind, xxhash64(w, first) AS key))
            || transform(words, w -> struct('word, endings' AS kind, xxhash64(w, last) AS key))
        )""",
    )
    is_value = (
        is_iri("subject") & ~is_blank("object") & ~has_predicate(name, OWL_SAME_AS)
    )
    values = statements.filter(is_value).selectExpr(
        "subject AS entity", "predicate", "xxhash64(object) AS value"
    )
    property_keys = splittable_join(values.distinct(), entities, ["entity"]).selectExpr(
        "id",
        """stack(3, concat('value, ', predicate), value,
                    concat('name, ', predicate), xxhash64(main.name, value),
                    concat('initials, ', predicate), xxhash64(main.first, value))""",
    )
    keys = name_keys.distinct().union(property_keys)
    return keys.selectExpr(
        "id AS entity", "xxhash64(kind) AS kind", "xxhash64(kind, key) AS group"
    )


def _weight_keys(keys: DataFrame, known: DataFrame) -> DataFrame:
    """Return each entity's shared keys with their ``evidence`` and its maximum, ``strongest``.

    ``bound`` is the evidence of this key plus that of the entity's more frequent keys. It is an
    upper bound for any pair whose rarest shared key is this one, and each pair only needs to be
    found under that key. ``parts`` is the number of arrays the entity's keys are split into.
    """
    keys = materialize(keys)
    group_sizes = materialize(
        keys.groupBy("group").agg(count("*").alias("size")).filter("size > 1")
    )
    # With both sides materialized, Spark can split the skewed keys of a plain join.
    shared_keys = materialize(
        keys.join(group_sizes, "group").withColumn(
            "crowding", expr("floor(log2(size - 1))")
        )
    )
    release(keys, group_sizes)
    cumulative_window = Window.partitionBy("entity").orderBy(desc("size"), "group")
    entity_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return splittable_join(
        shared_keys,
        materialize(_estimate_evidence(shared_keys, known)),
        _KEY_CLASS_COLUMNS,
    ).select(
        "entity",
        "group",
        "size",
        "evidence",
        F.sum("evidence").over(cumulative_window).alias("bound"),
        F.max("evidence").over(entity_window).alias("strongest"),
        ceil(count("*").over(entity_window) / _KEYS_PER_PART).alias("parts"),
    )


def _build_posting_lists(weighed: DataFrame) -> DataFrame:
    """Return each entity's position (``place``) in the posting list of each of its keys."""
    columns = ("entity", "group", "bound", "parts")
    is_short = col("size") <= _SHORT_LIST_SIZE
    position = row_number().over(Window.partitionBy("group").orderBy(desc("entity")))
    long_lists = weighed.filter(~is_short).select(*columns)
    numbered = add_row_number(long_lists, "group", [desc("entity")], "place")
    return numbered.union(weighed.filter(is_short).select(*columns, position))


def _build_profiles(weighed: DataFrame) -> DataFrame:
    """Collect the keys of each entity and ``part`` into ``groups`` and ``weights`` arrays."""
    return (
        weighed.groupBy("entity", pmod("group", "parts").alias("part"))
        .agg(collect_list(struct("group", "evidence")).alias("keys"))
        .selectExpr(
            "entity", "part", "keys.group AS groups", "keys.evidence AS weights"
        )
    )


def _update_best_matches(
    best: DataFrame, reading: DataFrame, listed: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Update each entity's ``best`` match by scoring the ``listed`` entries that could beat it."""
    candidates = listed.selectExpr(
        "group", "entity other", "bound other_bound", "parts other_parts"
    )
    endpoints_sql = (
        "struct(parts, entity), struct(other_parts AS parts, other AS entity)"
    )
    pairs, pair_count = materialize_with_count(
        many_to_many_join(reading, candidates, ["group"])
        .filter((col("entity") != col("other")) & _can_beat_best())
        .selectExpr(
            f"least({endpoints_sql}) AS small", f"greatest({endpoints_sql}) AS large"
        )
        .selectExpr("small.entity AS start", "large.entity AS end", "large.parts")
        .distinct()
    )
    paired_entities = pairs.selectExpr("explode(array(start, end)) AS entity")
    filtered_profiles, _ = split_by_bloom_filter(
        profiles, paired_entities, ["entity"], 2 * pair_count
    )
    return (
        _score_pairs(pairs, filtered_profiles)
        .selectExpr("stack(2, start, end, end, start) AS (entity, other)", "evidence")
        .select("entity", struct("evidence", "other").alias("best"))
        .union(best)
        .groupBy("entity")
        .agg(F.max("best").alias("best"))
    )


def _score_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Sum each pair's ``evidence``, probing the matching parts of ``end`` with ``start``'s keys."""
    probes = (
        splittable_join(
            pairs, profiles.selectExpr("entity AS start", "groups"), ["start"]
        )
        .selectExpr(
            "*",
            "explode(array_distinct(transform(groups, g -> pmod(g, parts)))) AS part",
        )
        .selectExpr(
            "start",
            "end",
            "part",
            "filter(groups, g -> pmod(g, parts) = part) AS sought",
        )
    )
    shared_evidence_sql = """aggregate(
        array_intersect(groups, sought), 0L,
        (total, g) -> total + weights[int(array_position(groups, g)) - 1]
    )"""
    joined = splittable_join(
        probes, profiles.withColumnRenamed("entity", "end"), ["end", "part"]
    )
    return joined.groupBy("start", "end").agg(
        F.sum(expr(shared_evidence_sql)).alias("evidence")
    )


def _pending_lists(
    reading: DataFrame, unscanned: DataFrame, best: DataFrame
) -> DataFrame:
    """Return the posting lists that each entity must continue scanning."""
    upper_bounds = unscanned.groupBy("group").agg(
        F.max("entity").alias("other"), F.max("bound").alias("other_bound")
    )
    unfinished = splittable_join(reading.drop("best"), upper_bounds, ["group"])
    return (
        splittable_join(unfinished, best, ["entity"])
        .filter(_can_beat_best())
        .select(reading.columns)
    )


def _can_beat_best() -> Column:
    return expr("struct(least(bound, other_bound) AS evidence, other) > best")


def _common_keys(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the keys shared by both entities of a pair, probing from the one with fewer keys."""
    key_counts = keys.groupBy("entity").count()
    for endpoint in ("start", "end"):
        pairs = splittable_join(
            pairs, key_counts.toDF(endpoint, f"{endpoint}_keys"), [endpoint]
        )
    oriented_pairs = pairs.selectExpr(
        "start",
        "end",
        "if(start_keys < end_keys, start, end) AS entity",
        "if(start_keys < end_keys, end, start) AS other",
    )
    other_keys = keys.selectExpr("entity AS other", "group")
    return splittable_join(
        splittable_join(oriented_pairs, keys, ["entity"]),
        other_keys,
        other_keys.columns,
    )


def _estimate_evidence(shared_keys: DataFrame, known: DataFrame) -> DataFrame:
    """Estimate -log P(two entities sharing a key differ), per key kind and log group size."""
    known, link_count = materialize_with_count(known)
    labeled_entities = known.selectExpr("start AS entity")
    endpoints = known.selectExpr("explode(array(start, end)) AS entity")
    examples = materialize(
        split_by_bloom_filter(shared_keys, endpoints, ["entity"], link_count)[0]
    )
    trials = (
        splittable_join(examples, labeled_entities, ["entity"], "left_semi")
        .selectExpr(*_KEY_CLASS_COLUMNS, "size - 1 AS trials")
        .union(shared_keys.selectExpr(*_KEY_CLASS_COLUMNS, "0"))
        .groupBy(*_KEY_CLASS_COLUMNS)
        .agg(F.sum("trials").alias("trials"))
    )
    hits = (
        _common_keys(known, examples)
        .groupBy(*_KEY_CLASS_COLUMNS)
        .agg(count("*").alias("hits"))
    )
    prior_trials = _PRIOR_TRIALS * F.pow(lit(2), "crowding")
    precision = (col("hits") + _PRIOR_TRIALS * _PRIOR_RATE) / (
        col("trials") + prior_trials
    )
    key_stats = trials.join(hits, _KEY_CLASS_COLUMNS, "left").fillna(0, "hits")
    return key_stats.select(
        *_KEY_CLASS_COLUMNS,
        ceil(-log1p(-precision) * _FIXED_POINT_SCALE).alias("evidence"),
    )
