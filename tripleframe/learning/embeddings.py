"""Train resource and predicate embeddings such that subject + predicate is close to the object.

This implements TransE (Bordes et al., 2013) with full-batch training. Links are partitioned into
blocks of bounded size and the embedding table into the same number of shards, so no machine holds
the whole model. In each epoch, a block requests the vectors for its links and for one negative
sample per link from the shards, then sends back the summed gradients. Each vector is therefore
shuffled once per block, regardless of how many of the block's links use it.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    concat_ws,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from tripleframe.functions.terms import is_iri
from tripleframe.learning.evaluation import (
    EvaluationResult,
    is_held_out,
    measure_hit_rate,
)
from tripleframe.model import TRIPLE_COLUMNS
from tripleframe.operators.joins import splittable_join, repartition_for_compute
from tripleframe.operators.ordering import add_row_number
from tripleframe.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

_HELD_OUT_SIXTEENTHS = 1
_MARGIN = 2.0
_INITIAL_LEARNING_RATE = 2.0
_LEARNING_RATE_DECAY = 0.9
# Gradients are summed as fixed-point integers so that sums do not depend on aggregation order.
_GRADIENT_SCALE = 1e6
# With this offset, nearly all sums fit in three bytes. The five high bytes are shuffled in a
# separate column, which compresses to almost nothing.
_GRADIENT_OFFSET = 2**23
_GRADIENT_DTYPE = np.dtype([("low", "V3"), ("high", "V5")])

_LINKS_PER_BLOCK = 2**17
_LINKS_PER_BATCH = 2**12

# Vectors are serialized as packed float32, which Spark shuffles and stores faster than arrays.
_VECTOR_SCHEMA = "id long, vector binary"
_REQUEST_SCHEMA = "shard long, block long, ids array<long>"
_RESPONSE_SCHEMA = "block long, ids array<long>, vectors binary"
_GRADIENT_SCHEMA = (
    "shard long, ids array<long>, links array<long>, low binary, high binary"
)
_Batches = Iterator[pa.RecordBatch]


class _Layout(NamedTuple):
    """The number of blocks and shards, and the number of resources for negative sampling."""

    parts: int
    resources: int

    def grouped(self, df: DataFrame, key: str) -> GroupedData:
        return repartition_for_compute(df, key, at_least=self.parts).groupBy(key)

    def shards(self, vectors: DataFrame) -> GroupedData:
        return self.grouped(
            vectors.withColumn("shard", pmod("id", lit(self.parts))), "shard"
        )

    def runs(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and offsets of each contiguous run of IDs in the same shard."""
        starts = np.flatnonzero(np.diff(ids % self.parts, prepend=-1))
        return ids[starts] % self.parts, np.append(starts, len(ids))

    def ends(self, block: pa.Table) -> np.ndarray:
        """Return four rows of IDs: subjects, predicates, objects and negative samples."""
        negative_ids = _flatten_to_numpy(block["draw"]) % self.resources + 1
        return np.stack(
            [*(_flatten_to_numpy(block[name]) for name in TRIPLE_COLUMNS), negative_ids]
        )


def embed_graph(
    statements: DataFrame, dimensions: int = 32, epochs: int = 8
) -> EvaluationResult:
    """Learn a ``vector`` for each resource and predicate ``term`` in the links between IRIs.

    Resource vectors are L2-normalized, so their dot product is their cosine similarity. The score
    is how often a held-out link has a lower error than a corrupted copy whose subject or object is
    replaced by a random resource.
    """
    triples = (
        statements.where(is_iri("subject", "object")).select(*TRIPLE_COLUMNS).distinct()
    )
    terms, (resource_count,) = materialize_with_metrics(
        _assign_term_ids(triples), F.max("id")
    )
    links, link_count = materialize_with_count(_encode_links(triples, terms))
    parallelism = statements.sparkSession.sparkContext.defaultParallelism
    layout = _Layout(
        max(math.ceil(link_count / _LINKS_PER_BLOCK), parallelism), resource_count
    )
    blocks = materialize(_build_blocks(links, layout))
    release(links)

    initial_values = array(*(F.hash("term", lit(index)) for index in range(dimensions)))
    vectors = materialize(
        terms.select("id", initial_values.alias("draws")).mapInArrow(
            _init_vectors, _VECTOR_SCHEMA
        )
    )
    for epoch in range(epochs):
        train_examples = _cogroup_examples(
            blocks.where("NOT held_out"), vectors, layout, seed=epoch
        )
        updated_vectors = materialize(
            _train_epoch(vectors, train_examples, layout, epoch)
        )
        release(vectors)
        vectors = updated_vectors

    test_examples = _cogroup_examples(
        blocks.where("held_out"), vectors, layout, seed=epochs
    )
    margins = test_examples.applyInArrow(
        partial(_compute_margins, layout=layout), "lead float"
    )
    unpacked = vectors.mapInArrow(_unpack_vectors, "id long, vector array<float>")
    return EvaluationResult(
        terms.join(unpacked, "id").select("term", "role", "vector"),
        measure_hit_rate("True links preferred", margins, col("lead") > 0),
    )


def _assign_term_ids(triples: DataFrame) -> DataFrame:
    """Assign negative IDs to predicates, and contiguous positive IDs to resources for sampling."""
    terms = triples.selectExpr(
        "stack(3, 'resource', subject, 'predicate', predicate, 'resource', object) AS (role, term)"
    )
    numbered = add_row_number(terms.distinct(), "role", ["term"], "place")
    return numbered.selectExpr(
        "role", "term", "if(role = 'resource', place, -place) AS id"
    )


def _encode_links(triples: DataFrame, terms: DataFrame) -> DataFrame:
    held_out = is_held_out(concat_ws(" ", *TRIPLE_COLUMNS), _HELD_OUT_SIXTEENTHS)
    links = triples.withColumn("held_out", held_out)
    for column in TRIPLE_COLUMNS:
        ids = terms.where("id < 0" if column == "predicate" else "id > 0").select(
            "term", "id"
        )
        links = splittable_join(links, ids.toDF(column, "id"), [column])
        links = links.drop(column).withColumnRenamed("id", column)
    return links


def _build_blocks(links: DataFrame, layout: _Layout) -> DataFrame:
    """Range-partition links into even blocks of arrays. Only high-degree subjects tend to split."""
    partitioned = links.repartitionByRange(layout.parts, *TRIPLE_COLUMNS)
    numbered = partitioned.withColumn("block", spark_partition_id().cast("long"))
    return (
        repartition_for_compute(numbered, "block", at_least=layout.parts)
        .groupBy("block", "held_out")
        .agg(sort_array(collect_list(struct(*TRIPLE_COLUMNS))).alias("links"))
        .select("block", "held_out", *(f"links.{name}" for name in TRIPLE_COLUMNS))
    )


def _cogroup_examples(
    blocks: DataFrame, vectors: DataFrame, layout: _Layout, seed: int
) -> PandasCogroupedOps:
    """Cogroup each block with the shard replies that contain its vectors.

    A link's ``draw`` selects the resource for its negative sample. That resource replaces the
    subject if ``draw`` is below zero, and the object otherwise.
    """
    sample_hashes = transform(
        arrays_zip(*TRIPLE_COLUMNS),
        lambda link: xxhash64(lit(str(seed)), *(link[name] for name in TRIPLE_COLUMNS)),
    )
    # Compute the hashes after repartitioning to keep them out of the shuffle.
    sampled_blocks = repartition_for_compute(
        blocks, "block", at_least=layout.parts
    ).withColumn("draw", sample_hashes)
    requests = sampled_blocks.mapInArrow(
        partial(_request_vectors, layout=layout), _REQUEST_SCHEMA
    )
    requests_by_shard = layout.grouped(requests, "shard").cogroup(
        layout.shards(vectors)
    )
    replies = requests_by_shard.applyInArrow(_lookup_vectors, _RESPONSE_SCHEMA)
    return sampled_blocks.groupBy("block").cogroup(layout.grouped(replies, "block"))


def _train_epoch(
    vectors: DataFrame, examples: PandasCogroupedOps, layout: _Layout, epoch: int
) -> DataFrame:
    gradients = examples.applyInArrow(
        partial(_compute_gradients, layout=layout), _GRADIENT_SCHEMA
    )
    shards = layout.grouped(gradients, "shard").cogroup(layout.shards(vectors))
    return shards.applyInArrow(
        partial(
            _apply_gradients, step=_INITIAL_LEARNING_RATE * _LEARNING_RATE_DECAY**epoch
        ),
        _VECTOR_SCHEMA,
    )


def _init_vectors(batches: _Batches) -> _Batches:
    """Initialize resources to random unit vectors and predicates to zero."""
    for batch in batches:
        ids = batch["id"].to_numpy()
        unit_vectors = _l2_normalize(_lists_to_matrix(batch["draws"]).astype(float))
        yield _pack_vectors(ids, np.where(ids[:, None] > 0, unit_vectors, 0))


def _request_vectors(batches: _Batches, layout: _Layout) -> _Batches:
    """Yield the distinct vector IDs that each block needs from each shard."""
    for block in (
        pa.table(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    ):
        ids = np.unique(layout.ends(block))
        ids = ids[np.argsort(ids % layout.parts, kind="stable")]
        shards, offsets = layout.runs(ids)
        block_ids = np.full(len(shards), block["block"][0].as_py())
        requested_ids = pa.ListArray.from_arrays(offsets, ids)
        yield pa.record_batch(
            {"shard": shards, "block": block_ids, "ids": requested_ids}
        )


def _lookup_vectors(requests: pa.Table, shard: pa.Table) -> pa.Table:
    requested_ids = requests["ids"].combine_chunks()
    indices = _slots(shard["id"].to_numpy(), _flatten_to_numpy(requests["ids"]))
    vectors = _binary_to_matrix(shard["vector"], len(shard))[indices]
    offsets = np.append(0, requested_ids.value_lengths().to_numpy().cumsum())
    return requests.select(["block", "ids"]).append_column(
        "vectors", _split_to_binary(vectors, offsets)
    )


def _compute_gradients(block: pa.Table, replies: pa.Table, layout: _Layout) -> pa.Table:
    """Sum the gradients of a block's margin-violating links per vector, grouped by shard."""
    ids = _flatten_to_numpy(replies["ids"])
    vectors = _binary_to_matrix(replies["vectors"], len(ids))
    totals, link_counts = np.full(
        vectors.shape, _GRADIENT_OFFSET, "<i8"
    ), np.zeros_like(ids)
    for indices, corrupt_subject in _iter_link_batches(block, ids, layout):
        pos_error, neg_error, margin = _compute_errors(
            vectors[indices], corrupt_subject
        )
        neg_subject_error = neg_error * corrupt_subject
        neg_object_error = neg_error - neg_subject_error
        term_gradients = [
            pos_error - neg_object_error,
            pos_error - neg_error,
            neg_subject_error - pos_error,
            neg_object_error - neg_subject_error,
        ]
        violates_margin = margin < _MARGIN
        for term_indices, gradient in zip(indices[:, violates_margin], term_gradients):
            _scatter_add_rows(
                totals,
                term_indices,
                (gradient[violates_margin] * _GRADIENT_SCALE).astype(np.int64),
            )
            np.add.at(link_counts, term_indices, 1)
    has_gradient = link_counts > 0
    shards, offsets = layout.runs(ids[has_gradient])
    totals = totals[has_gradient].view(_GRADIENT_DTYPE)
    return pa.table(
        {
            "shard": shards,
            "ids": pa.ListArray.from_arrays(offsets, ids[has_gradient]),
            "links": pa.ListArray.from_arrays(offsets, link_counts[has_gradient]),
            **{
                name: _split_to_binary(totals[name], offsets)
                for name in _GRADIENT_DTYPE.names
            },
        }
    )


def _apply_gradients(shares: pa.Table, shard: pa.Table, step: float) -> pa.Table:
    """Update resources by their normalized gradient and predicates by their mean gradient."""
    ids = shard["id"].to_numpy()
    vectors = _binary_to_matrix(shard["vector"], len(shard))
    indices = _slots(ids, _flatten_to_numpy(shares["ids"]))
    partial_sums = np.empty(len(indices) * vectors.shape[1], "<i8")
    for name in _GRADIENT_DTYPE.names:
        partial_sums.view(_GRADIENT_DTYPE)[name] = _binary_to_numpy(
            shares[name], _GRADIENT_DTYPE[name]
        )
    partial_sums -= _GRADIENT_OFFSET
    totals = np.zeros(vectors.shape, np.int64)
    link_counts = np.zeros_like(ids)
    _scatter_add_rows(totals, indices, partial_sums.reshape(-1, vectors.shape[1]))
    np.add.at(link_counts, indices, _flatten_to_numpy(shares["links"]))

    gradients = totals / _GRADIENT_SCALE
    resource_vectors = _l2_normalize(vectors - step * _l2_normalize(gradients))
    predicate_vectors = vectors - step * gradients / np.maximum(link_counts, 1)[:, None]
    return pa.table(
        _pack_vectors(
            ids, np.where(ids[:, None] > 0, resource_vectors, predicate_vectors)
        )
    )


def _compute_margins(block: pa.Table, replies: pa.Table, layout: _Layout) -> pa.Table:
    ids = _flatten_to_numpy(replies["ids"])
    vectors = _binary_to_matrix(replies["vectors"], len(ids))
    margins = [
        _compute_errors(vectors[indices], corrupt_subject)[2]
        for indices, corrupt_subject in _iter_link_batches(block, ids, layout)
    ]
    return pa.table({"lead": np.concatenate(margins)})


def _unpack_vectors(batches: _Batches) -> _Batches:
    for batch in batches:
        vectors = _binary_to_matrix(batch["vector"], len(batch))
        yield pa.record_batch({"id": batch["id"], "vector": _matrix_to_lists(vectors)})


def _iter_link_batches(
    block: pa.Table, ids: np.ndarray, layout: _Layout
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch of links as term indices into ``ids`` and a subject-corruption mask."""
    indices = _slots(ids, layout.ends(block))
    corrupt_subject = _flatten_to_numpy(block["draw"]) < 0
    for start in range(0, len(corrupt_subject), _LINKS_PER_BATCH):
        batch_slice = slice(start, start + _LINKS_PER_BATCH)
        yield indices[:, batch_slice], corrupt_subject[batch_slice, None]


def _compute_errors(
    term_vectors: np.ndarray, corrupt_subject: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each link's error vector, that of its negative sample, and the squared-norm margin."""
    subject, predicate, object_, replacement = term_vectors
    pos_error = subject + predicate - object_
    neg_error = predicate + np.where(
        corrupt_subject, replacement - object_, subject - replacement
    )
    return pos_error, neg_error, (neg_error**2 - pos_error**2).sum(axis=1)


def _slots(ids: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    order = np.argsort(ids)
    return order[np.searchsorted(ids[order], lookup_ids)]


def _scatter_add_rows(
    totals: np.ndarray, indices: np.ndarray, rows: np.ndarray
) -> None:
    """Apply ``np.add.at`` with flat indices, which is several times faster than row indices."""
    columns = np.arange(totals.shape[1])
    for start in range(0, len(indices), _LINKS_PER_BATCH):
        batch_slice = slice(start, start + _LINKS_PER_BATCH)
        flat_indices = indices[batch_slice, None] * len(columns) + columns
        np.add.at(totals.reshape(-1), flat_indices.ravel(), rows[batch_slice].ravel())


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _pack_vectors(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"id": ids, "vector": list(map(bytes, vectors.astype(np.float32)))}
    )


def _split_to_binary(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [rows[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )


def _binary_to_numpy(packed: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)


def _binary_to_matrix(
    packed: pa.Array | pa.ChunkedArray, vector_count: int
) -> np.ndarray:
    return _binary_to_numpy(packed, np.dtype(np.float32)).reshape(vector_count, -1)


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
