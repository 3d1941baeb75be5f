"""Count aligned token id pairs across a corpus, and score each document using those counts.

The counts form a translation table between the two vocabularies. Each task pre-aggregates its own
documents, so even a pair that occurs in every document shuffles only about one row per task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    length,
    monotonically_increasing_id,
    zeroifnull,
)

from tripleframe.llm.frames import (
    PortableBroadcast,
    alias_by_position,
    add_columns_by_block,
)
from tripleframe.llm.words import (
    to_list_array,
    block_slices,
    list_bounds,
    offsets,
    segment_sums,
)
from tripleframe.operators.joins import splittable_join
from tripleframe.storage import materialize

MAX_BROADCAST_PAIRS = 2**20

_MAX_BUFFERED_PAIRS = 2**20
_LINK_COLUMNS = ("pairs", "pair_links")
_SCORE_COLUMNS = ("n_best", "count_sum")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Return one row per linked (``a_id``, ``b_id``) pair with its count of ``documents``.

    ``is_best`` marks the pair with the highest count for its ``a_id``, including all ties. Every
    row of ``aligned`` counts as a document, including duplicates; null ``pairs`` are treated as
    empty. Other columns are ignored, and empty input returns no rows.
    """
    counts = (
        aligned.select("pairs")
        .mapInArrow(_count_partition_pairs, "pair long, documents long")
        .groupBy("pair")
        .agg(F.sum("documents").alias("documents"))
        .selectExpr(
            "int(pair >> 32) AS a_id", "int(pair & 4294967295) AS b_id", "documents"
        )
    )
    # Each window partition is bounded by the size of the other vocabulary.
    max_count = F.max("documents").over(Window.partitionBy("a_id"))
    return counts.withColumn("is_best", col("documents") == max_count)


def score_links(
    aligned: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace ``pairs`` and ``pair_links`` with two sums over each document's links.

    ``counts`` is a materialized result of :func:`count_pairs`. ``n_best`` is the number of links
    whose pair is marked ``is_best``, and ``count_sum`` is the sum of their pairs' document counts
    over all links. Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast and
    looked up map-side, which removes the hot keys from the join on the remaining pairs. The limit
    does not affect the result.

    Documents without links score zero, and pairs missing from ``counts`` contribute nothing.
    Duplicate rows are scored independently. Existing columns with an output name are replaced, and
    other columns pass through. Empty input returns no rows.
    """
    pair_scores = counts.selectExpr(
        "shiftleft(bigint(a_id), 32) | b_id AS pair",
        "bigint(is_best) AS n_best",
        "documents AS count_sum",
    )
    common_pairs = PortableBroadcast(
        aligned.sparkSession,
        _most_frequent_pairs(pair_scores, max_broadcast_pairs).toArrow(),
    )
    aliased = alias_by_position(aligned.drop(*_SCORE_COLUMNS), *_LINK_COLUMNS)
    partially_scored = add_columns_by_block(
        aliased,
        _LINK_COLUMNS,
        lambda pairs, links: _score_common_pairs(pairs, links, common_pairs.value),
        "n_best long, count_sum long, rare array<struct<pair long, links long>>",
        keep_inputs=False,
    )
    # The generated id depends on row order, so materialize it before using it as a shuffle key.
    rows = materialize(
        partially_scored.withColumn("serial", monotonically_increasing_id())
    )
    rare_scores = (
        splittable_join(rows.select("serial", inline("rare")), pair_scores, ["pair"])
        .groupBy("serial")
        .agg(
            *(
                F.sum(col(score) * col("links")).alias(f"rare_{score}")
                for score in _SCORE_COLUMNS
            )
        )
    )
    totals = (col(score) + zeroifnull(f"rare_{score}") for score in _SCORE_COLUMNS)
    scored = rows.join(rare_scores, "serial", "left").select(
        *aliased.drop(*_LINK_COLUMNS).columns, *totals
    )
    return scored.toDF(
        *aligned.drop(*_SCORE_COLUMNS, *_LINK_COLUMNS).columns, *_SCORE_COLUMNS
    )


def _count_partition_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the pairs in a partition, flushing partial counts whenever the buffer is full."""
    empty = counts = pa.schema(
        {"pair": pa.int64(), "documents": pa.int64()}
    ).empty_table()
    for pair_lists in (batch[0] for batch in batches):
        for block in block_slices(pair_lists, _MAX_BUFFERED_PAIRS):
            block_counts = pa.table(
                pc.value_counts(pair_lists[block].flatten()).flatten(),
                schema=empty.schema,
            )
            grouped = pa.concat_tables([counts, block_counts]).group_by(
                "pair", use_threads=False
            )
            counts = grouped.aggregate([("documents", "sum")]).rename_columns(
                empty.column_names
            )
            if len(counts) >= _MAX_BUFFERED_PAIRS:
                yield from counts.to_batches()
                counts = empty
    yield from counts.to_batches()


def _most_frequent_pairs(pair_scores: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` top pairs, taking whole buckets by the bit length of the count."""
    bit_length = length(F.bin("count_sum"))
    for bucket, n_pairs in sorted(
        pair_scores.groupBy(bit_length).count().collect(), reverse=True
    ):
        if (limit := limit - n_pairs) < 0:
            return pair_scores.filter(bit_length > bucket)
    return pair_scores


def _score_common_pairs(
    pairs: pa.ListArray, pair_links: pa.ListArray, common_pairs: pa.Table
) -> list[pa.Array]:
    """Return each document's scores from common pairs, plus its rare pairs and link counts."""
    bounds = list_bounds(pairs)
    link_counts = pair_links.flatten().to_numpy()
    indices = (
        pc.index_in(pairs.flatten(), common_pairs["pair"]).fill_null(-1).to_numpy()
    )
    score_arrays = (
        np.append(common_pairs[score].to_numpy(), 0)[indices]
        for score in _SCORE_COLUMNS
    )
    is_rare = indices < 0
    rare_fields = [pairs.flatten().filter(is_rare), pa.array(link_counts[is_rare])]
    return [
        *(
            pa.array(segment_sums(scores * link_counts, bounds))
            for scores in score_arrays
        ),
        to_list_array(
            pa.StructArray.from_arrays(rare_fields, ["pair", "links"]),
            offsets(is_rare)[bounds],
        ),
    ]
