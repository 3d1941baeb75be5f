"""Find candidate duplicate passages and remove spans. Shared by both span removers.

The minimiser of a window of words is its n-gram with the smallest hash, the leftmost on a tie
(Roberts et al., 2004). It depends only on the window's content, so a window can be a duplicate only
if its minimiser is selected at two or more positions. Consecutive windows that select the same
position form a *walk*. One row per walk is far fewer than one per window, and misses no duplicates.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, sort_array, struct

from tripleframe.llm.frames import KEY_COLUMNS, KEY_SCHEMA, transform_partitions
from tripleframe.llm.words import (
    Words,
    block_slices,
    doubling_steps,
    run_start_mask,
    to_utf8_bytes,
    window_hashes,
)
from tripleframe.operators.joins import splittable_join
from tripleframe.storage import materialize, release

_WALK_SCHEMA = (
    f"{KEY_SCHEMA}, start int, end int, anchor int, minimiser long, content long"
)
_REMOVAL_SCHEMA = (
    "doc_id long, n_words long, n_removed long, spans array<struct<start: int, end: int>>,"
    " kept_text binary"
)
_POSITION_MASK = np.uint64(2**32 - 1)


def shared_walks(texts: DataFrame, window_size: int, seed: int = 0) -> DataFrame:
    """Return the materialized walks of keyed ``texts`` whose ``minimiser`` occurs in another walk.

    A walk covers the word range [``start``, ``end``). ``anchor`` is the word position of its
    minimiser, and ``content`` is a hash of its words. ``forks`` is true if the walks sharing that
    minimiser differ in content.
    """

    def extract_partition_walks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch["text"]):
                yield _extract_walks(batch[block], window_size, seed)

    walks = materialize(
        texts.select(*KEY_COLUMNS, "text").mapInArrow(
            extract_partition_walks, _WALK_SCHEMA
        )
    )
    repeated_minimisers = (
        walks.groupBy("minimiser")
        .agg(
            count("*").alias("places"),
            (F.min("content") != F.max("content")).alias("forks"),
        )
        .filter("places > 1")
        .drop("places")
    )
    candidate_walks = materialize(
        splittable_join(walks, repeated_minimisers, ["minimiser"])
    )
    release(walks)
    return candidate_walks


def attach_findings(
    texts: DataFrame, findings: DataFrame, fields: Iterable[str], how: str = "inner"
) -> DataFrame:
    """Join each row of the keyed ``texts`` with a sorted array of its distinct ``findings``.

    A text has at most a few findings per word, so the array size is bounded by the text length.
    """
    findings_array = sort_array(collect_set(struct(*fields))).alias("findings")
    return splittable_join(
        texts, findings.groupBy(*KEY_COLUMNS).agg(findings_array), KEY_COLUMNS, how
    )


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove each span's word range [``start``, ``end``) from the keyed ``texts``."""
    texts_with_spans = attach_findings(texts, spans, ["start", "end"], "left").select(
        "doc_id", col("text").cast("binary"), "findings.start", "findings.end"
    )
    cleaned = transform_partitions(
        texts_with_spans,
        lambda rows: (_remove_text_spans(*row) for row in rows),
        _REMOVAL_SCHEMA,
    )
    return cleaned.withColumn("kept_text", col("kept_text").cast("string"))


def _extract_walks(
    batch: pa.RecordBatch, window_size: int, seed: int
) -> pa.RecordBatch:
    words = Words(to_utf8_bytes(batch["text"]))
    ngram_size = max(window_size // 3, 1)
    ngram_hashes = window_hashes(words.hashes(seed), ngram_size)
    window_minima = ngram_hashes & ~_POSITION_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    for step in doubling_steps(window_size - ngram_size + 1):
        window_minima = np.minimum(window_minima[:-step], window_minima[step:])

    starts, _ = words.windows(window_size)
    anchors = (window_minima[starts] & _POSITION_MASK).view(np.int64)
    run_starts = np.flatnonzero(run_start_mask(anchors))
    content_hashes = np.add.reduceat(
        window_hashes(ngram_hashes, window_size - ngram_size + 1)[starts], run_starts
    )
    lengths = np.diff(run_starts, append=len(starts)) + window_size - 1
    starts = starts[run_starts]
    anchors = anchors[run_starts]
    row_indices = np.searchsorted(words.bounds, starts, "right") - 1
    position_columns = {"start": starts, "end": starts + lengths, "anchor": anchors}
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in KEY_COLUMNS}
        | {
            name: (positions - words.bounds[row_indices]).astype(np.int32)
            for name, positions in position_columns.items()
        }
        | {
            "minimiser": ngram_hashes[anchors].view(np.int64),
            "content": content_hashes.view(np.int64),
        }
    )


def _remove_text_spans(
    doc_id: int | None, text: bytes, starts: list | None, ends: list | None
) -> tuple:
    words = text.split()
    kept_words = []
    merged_spans = []
    cursor = 0
    for start, end in zip(starts or (), ends or ()):
        if merged_spans and start <= cursor:
            start = merged_spans.pop()[0]
        kept_words += words[cursor:start]
        cursor = max(cursor, end)
        merged_spans.append((start, cursor))
    kept_words += words[cursor:]
    return (
        doc_id,
        len(words),
        len(words) - len(kept_words),
        merged_spans,
        b" ".join(kept_words),
    )
