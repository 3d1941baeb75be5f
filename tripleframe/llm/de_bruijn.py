"""Remove repeated passages by compacting the corpus's De Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1. A document is a walk
through that graph, and a repeated passage is a run of edges traversed at least twice. Repeated
edges are compacted into non-branching paths, and the words at each path's source offsets are then
compared, once per path instead of once per window.

As in minimiser-partitioned compaction (Chikhi, Limasset and Medvedev, 2016), edges are first
grouped by minimiser. If all walks of a minimiser are identical, they contain no branches, and each
stays one long edge. The others are split into one edge per window. All edges are then counted and
joined to their successors to form the maximal paths.
"""

import hashlib
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, when

from tripleframe.errors import TripleframeError
from tripleframe.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_texts,
    transform_partitions,
)
from tripleframe.llm.minimisers import remove_spans, shared_walks, attach_findings
from tripleframe.llm.words import (
    Words,
    block_slices,
    concat_ranges,
    to_utf8_bytes,
    window_hashes,
)
from tripleframe.operators.joins import splittable_join
from tripleframe.storage import materialize, release

# Edges and paths of any length are keyed by the two nodes of their first window.
_EDGE_COLUMNS = ["source", "target"]
_NEXT_EDGE_COLUMNS = ["next_source", "next_target"]
_EDGE_SCHEMA = (
    f"{KEY_SCHEMA}, start int, end int, source long, target long,"
    " next_source long, next_target long"
)
_SEEDS = range(4)


def remove_repeated_windows(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every run of ``window`` consecutive words that occurs more than once in the corpus.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as
    word offsets from ``start`` to ``end`` (exclusive), and ``kept_text``, the remaining words
    joined by single spaces.

    All occurrences are removed, even within one document, so no tie-breaking is needed and
    duplicate rows all lose their text. Words are compared without normalization. Nothing is removed
    from a text shorter than the window, and a null text is treated as empty. Null or duplicate
    ``doc_id`` values pass through, and other columns are ignored. Texts are never truncated, and
    empty input returns no rows.
    """
    texts = select_keyed_texts(documents)
    return remove_spans(texts, repeated_paths(texts, window))


def repeated_paths(texts: DataFrame, window: int) -> DataFrame:
    """Materialize every verified occurrence of a maximal repeated path in the keyed ``texts``.

    Each row spans words ``start`` to ``end`` (exclusive); ``source`` and ``target`` key the path.
    """
    if window < 2:
        raise ValueError("A window needs at least two words")
    for seed in _SEEDS:
        walks = shared_walks(texts, window, seed)
        candidates = materialize(
            attach_findings(texts, walks, ["start", "end", "forks"])
        )
        release(walks)
        paths = _compact_graph(candidates, window, seed)
        verified = _occurrences_match(paths, candidates.select(*KEY_COLUMNS, "text"))
        release(candidates)
        if verified:
            return paths
        release(paths)
    raise TripleframeError("Different passages hash alike under every seed")


def _compact_graph(candidates: DataFrame, window: int, seed: int) -> DataFrame:
    def extract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch["text"]):
                yield _edge_occurrences(batch[block], window, seed)

    occurrences = candidates.select(*KEY_COLUMNS, "text", "findings").mapInArrow(
        extract_edges, _EDGE_SCHEMA
    )
    # If an edge's occurrences have different successors, use a sentinel that matches no edge.
    successor_aggs = (
        expr(f"if(min({n}) = max({n}), min({n}), ~source) AS {n}")
        for n in _NEXT_EDGE_COLUMNS
    )
    edges = materialize(
        occurrences.groupBy(*_EDGE_COLUMNS)
        .agg(count("*").alias("uses"), *successor_aggs)
        .filter("uses > 1")
    )
    endpoints = materialize(_path_endpoints(edges))
    endpoint_occurrences = splittable_join(
        occurrences.drop(*_NEXT_EDGE_COLUMNS), endpoints, _EDGE_COLUMNS
    )
    # A path is always traversed in full, so it ends at the next terminal edge in the same document.
    descending_window = Window.partitionBy(*KEY_COLUMNS).orderBy(desc("start"))
    path_end = F.min(when(~col("is_first"), col("end"))).over(descending_window)
    compacted = (
        endpoint_occurrences.distinct().withColumn("end", path_end).filter("is_first")
    )
    paths = materialize(compacted.select(*KEY_COLUMNS, "start", "end", *_EDGE_COLUMNS))
    release(edges, endpoints)
    return paths


def _path_endpoints(edges: DataFrame) -> DataFrame:
    """Return the first and last edge of each path.

    Two edges are merged if the first is always followed by the second and their counts are equal.
    """
    join_keys = [*_NEXT_EDGE_COLUMNS, "uses"]
    successors = edges.select(*_EDGE_COLUMNS, "uses").toDF(*join_keys)
    first_edges = splittable_join(
        successors, edges.select(*join_keys), join_keys, "left_anti"
    )
    last_edges = splittable_join(edges, successors, join_keys, "left_anti")
    return last_edges.selectExpr(*_EDGE_COLUMNS, "false AS is_first").union(
        first_edges.selectExpr(*_NEXT_EDGE_COLUMNS, "true")
    )


def _edge_occurrences(batch: pa.RecordBatch, window: int, seed: int) -> pa.RecordBatch:
    """Return one edge per non-branching walk, and one edge per window of each branching walk."""
    words = Words(to_utf8_bytes(batch["text"]))
    walks = batch["findings"].flatten()
    nodes = window_hashes(words.hashes(seed), window - 1).view(np.int64)
    walk_starts, walk_ends, is_branching = (
        field.to_numpy(zero_copy_only=False) for field in walks.flatten()
    )
    window_counts = walk_ends - walk_starts - window + 1
    edge_counts = np.where(is_branching, window_counts, 1)
    doc_indices = (
        pc.list_parent_indices(batch["findings"]).to_numpy().repeat(edge_counts)
    )
    starts = concat_ranges(walk_starts, edge_counts)
    lengths = np.where(is_branching, 1, window_counts).repeat(edge_counts)
    ends = starts + lengths + window - 1
    positions = words.bounds[doc_indices] + starts
    has_next = ends < words.counts[doc_indices]
    return pa.record_batch(
        {name: batch[name].take(doc_indices) for name in KEY_COLUMNS}
        | {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
        | {
            "source": nodes[positions],
            "target": nodes[positions + 1],
            "next_source": nodes[positions + lengths],
        }
        | {
            "next_target": np.where(
                has_next,
                nodes.take(positions + lengths + 1, mode="clip"),
                ~nodes[positions],
            )
        }
    )


def _occurrences_match(paths: DataFrame, texts: DataFrame) -> bool:
    """Check that all occurrences of each path have the same words, using 128 bits of SHA-256."""

    def hash_occurrences(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, *columns in rows:
            words = text.split()
            for start, end, *path_key in zip(*columns):
                digest = hashlib.sha256(b" ".join(words[start:end])).digest()
                yield *path_key, *struct.unpack_from("<qq", digest)

    fields = ["start", "end", *_EDGE_COLUMNS]
    texts_with_paths = attach_findings(texts, paths, fields).select(
        col("text").cast("binary"), *(f"findings.{field}" for field in fields)
    )
    return (
        transform_partitions(
            texts_with_paths,
            hash_occurrences,
            "source long, target long, high long, low long",
        )
        .groupBy(*_EDGE_COLUMNS)
        .agg(
            expr(
                "count(*) > 1 AND min(high) = max(high) AND min(low) = max(low) AS alike"
            )
        )
        .agg(count_if(~col("alike")) == 0)
        .first()[0]
    )
