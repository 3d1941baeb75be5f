"""Reduce each document to the shingles it shares with other documents, ordered rarest first.

A shingle that occurs once cannot contribute to an overlap, so it only needs to be counted. To avoid
one row per shingle, documents are hash-partitioned into *packs* of a few megabytes, and the hash
space is split into as many *shards*. Each pack splits its partial counts by hash into at most
``fan_out`` arrays. If there are more packs than that, a tree aggregation merges the arrays of up to
``fan_out`` packs (a *team*) at each level and splits them into finer shards. Totals greater than
one are propagated back down the same tree. Even a very frequent shingle costs only one entry per
pack, and a task holds about one pack of data regardless of corpus size.

Shingles are 64-bit hashes, counted in hash buckets called *slots*. A rare bucket collision can only
overestimate a shingle's frequency, which does not affect the results.
"""

import hashlib
import itertools
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, xxhash64

from tripleframe.llm.frames import KEY_COLUMNS, KEY_SCHEMA, arrow_type
from tripleframe.llm.words import (
    Words,
    offsets,
    run_start_mask,
    to_utf8_bytes,
    window_hashes,
)
from tripleframe.operators.joins import repartition_for_compute

PACK_BYTES = 6 * 2**20
FAN_OUT = 512

_ROW_BYTES = 128
_PACKS_PER_TASK = 16
_SHARD_SLOTS = 2**32
_SHARD_COUNTS_SCHEMA = "pack long, shard long, slots binary, counts binary"
_PROFILE_SCHEMA = (
    "set_id binary, shared binary, prefix array<long>, n_leading int, private_share double,"
    " min_hash long, max_hash long"
)


def shingle_profiles(
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    pack_bytes: int = PACK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, the ``rows`` count, ``n_shingles`` and ``profile`` per key of ``texts``.

    The profile is null if too few shingles are shared to reach ``threshold``. Otherwise it has:

    - ``set_id``: a digest of the full shingle set.
    - ``shared``: the shared shingles as packed binary, along with ``min_hash`` and ``max_hash``.
    - ``prefix``: the rarest shared shingles, for prefix filtering. If two sets are similar, one of
      the first ``n_leading`` shingles of the smaller set is in the prefix of the other (Xiao, Wang,
      Lin and Yu, 2008).
    - ``private_share``: the fraction of shingles that are unique to this document.
    """
    texts, total_bytes = _deduplicate_by_key(texts)
    n_packs = total_bytes // pack_bytes + 1
    levels = max(math.ceil(math.log(n_packs, fan_out)), 1)
    arity = next(arity for arity in itertools.count(1) if arity**levels >= n_packs)
    shard_size = _SHARD_SLOTS * arity ** (levels - 1)
    min_partitions = n_packs // _PACKS_PER_TASK
    slot_width = np.uint64(2**32 // arity**levels + 1)
    profile_type = arrow_type(_PROFILE_SCHEMA)

    def count_shingles(pack: pa.Table) -> pa.Table:
        sets = shingle_sets(to_utf8_bytes(pack["text"]), width)
        duplicate_sets = itertools.compress(sets, pack["rows"].to_numpy() > 1)
        slots = np.concatenate([*sets, *duplicate_sets]) // slot_width
        return _shard_counts(
            pack["pack"][0], *np.unique(slots, return_counts=True), shard_size
        )

    def build_profiles(pack: pa.Table, totals: pa.Table) -> pa.Table:
        frequencies = _DocumentFrequencies(totals, shard_size)
        sets = shingle_sets(to_utf8_bytes(pack["text"]), width)
        profiles = [
            _build_profile(shingles, frequencies.of(shingles // slot_width), threshold)
            for shingles in sets
        ]
        return (
            pack.select([*KEY_COLUMNS, "doc_id", "rows"])
            .append_column("n_shingles", pa.array(map(len, sets), pa.int64()))
            .append_column("profile", pa.array(profiles, profile_type))
        )

    with_pack_id = texts.withColumn("pack", pmod(xxhash64(*KEY_COLUMNS), lit(n_packs)))
    packs = repartition_for_compute(with_pack_id, "pack", at_least=min_partitions)
    partial_counts = packs.groupBy("pack").applyInArrow(
        count_shingles, _SHARD_COUNTS_SCHEMA
    )
    totals = repartition_for_compute(
        _aggregate_corpus_counts(partial_counts, shard_size, arity, min_partitions),
        "pack",
        at_least=min_partitions,
    )
    schema = f"{KEY_SCHEMA}, doc_id long, rows long, n_shingles long, profile struct<{_PROFILE_SCHEMA}>"
    cogrouped = packs.groupBy("pack").cogroup(totals.groupBy("pack"))
    return cogrouped.applyInArrow(build_profiles, schema)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, after lowercasing ASCII letters."""
    words = Words([text.lower() for text in texts])
    sets = []
    hashes = words.hashes()
    windows = window_hashes(hashes, width)
    for start, n_words in zip(words.bounds.tolist(), words.counts.tolist()):
        if n_words >= width:
            shingles = np.sort(windows[start : start + n_words - width + 1])
            sets.append(shingles[run_start_mask(shingles)])
        else:
            text_hash = xxhash.xxh3_64_intdigest(
                hashes[start : start + n_words].tobytes()
            )
            sets.append(np.array([text_hash] if n_words else [], np.uint64))
    return sets


def _deduplicate_by_key(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the deduplicated rows and their estimated size in bytes.

    Duplicates could make a pack too large. The texts are shuffled only if a key is duplicated.
    """
    row_count = count("*").alias("rows")
    key_stats = texts.groupBy(*KEY_COLUMNS).agg(
        row_count, F.max(octet_length("text")).alias("bytes")
    )
    total_bytes, max_rows_per_key = key_stats.agg(
        F.sum(col("bytes") + _ROW_BYTES), F.max("rows")
    ).first()
    if max_rows_per_key == 1:
        return texts.withColumn("rows", lit(1).cast("long")), total_bytes
    return texts.groupBy(*texts.columns).agg(row_count), total_bytes or 0


def _aggregate_corpus_counts(
    partial_counts: DataFrame, shard_size: int, arity: int, min_partitions: int
) -> DataFrame:
    """Replace partial counts with corpus totals above one, for shards of ``shard_size`` slots."""
    if shard_size == _SHARD_SLOTS:
        shards = repartition_for_compute(
            partial_counts, "shard", at_least=min_partitions
        ).groupBy("shard")
        return shards.applyInArrow(_totals, _SHARD_COUNTS_SCHEMA)

    def merge_counts(rows: pa.Table) -> pa.Table:
        slots, group_ids = np.unique(_slots(rows, shard_size), return_inverse=True)
        counts = np.bincount(group_ids, _unpack(rows["counts"], np.uint16)[0])
        return _shard_counts(rows["team"][0], slots, counts, shard_size // arity)

    def propagate_totals(rows: pa.Table, totals: pa.Table) -> pa.Table:
        return _build_frequency_responses(
            rows,
            _DocumentFrequencies(totals, shard_size // arity).of(
                _slots(rows, shard_size)
            ),
            shard_size,
        )

    def group_by_team(df: DataFrame, team_expr: str, shard: str) -> GroupedData:
        keyed = df.selectExpr("*", f"{team_expr} AS team", f"{shard} AS team_shard")
        return repartition_for_compute(
            keyed, "team", "team_shard", at_least=min_partitions
        ).groupBy("team", "team_shard")

    grouped = group_by_team(partial_counts, f"pack div {arity}", "shard")
    totals = _aggregate_corpus_counts(
        grouped.applyInArrow(merge_counts, _SHARD_COUNTS_SCHEMA),
        shard_size // arity,
        arity,
        min_partitions,
    )
    cogrouped = grouped.cogroup(group_by_team(totals, "pack", f"shard div {arity}"))
    return cogrouped.applyInArrow(propagate_totals, _SHARD_COUNTS_SCHEMA)


class _DocumentFrequencies:
    """Lookup of corpus-wide document frequencies for the slots of one pack or team."""

    def __init__(self, totals: pa.Table, shard_size: int):
        totals = totals.sort_by("shard")
        self._slots = np.append(_slots(totals, shard_size), np.iinfo(np.uint64).max)
        self._counts = np.append(_unpack(totals["counts"], np.uint32)[0], 1)

    def of(self, slots: np.ndarray) -> np.ndarray:
        indices = self._slots.searchsorted(slots)
        return np.where(self._slots[indices] == slots, self._counts[indices], 1)


def _shard_counts(
    pack_id: pa.Scalar, slots: np.ndarray, counts: np.ndarray, shard_size: int
) -> pa.Table:
    """Split sorted slots and their counts into one row per shard of ``shard_size`` slots."""
    shards = (slots // np.uint64(shard_size)).view(np.int64)
    bounds = np.append(np.flatnonzero(run_start_mask(shards)), len(shards))
    return pa.table(
        {
            "pack": pa.repeat(pack_id, len(bounds) - 1),
            "shard": shards[bounds[:-1]],
            "slots": _pack(
                (slots % np.uint64(shard_size)).astype(_slot_dtype(shard_size)), bounds
            ),
            "counts": _pack(_saturating_cast(counts, np.uint16), bounds),
        }
    )


def _slots(rows: pa.Table, shard_size: int) -> np.ndarray:
    local_slots, bounds = _unpack(rows["slots"], _slot_dtype(shard_size))
    shards = rows["shard"].to_numpy().astype(np.uint64).repeat(np.diff(bounds))
    return shards * np.uint64(shard_size) + local_slots


def _slot_dtype(shard_size: int) -> np.dtype:
    return np.min_scalar_type(shard_size - 1)


def _totals(shard: pa.Table) -> pa.Table:
    """Sum the partial counts of one shard at the finest level of the tree aggregation."""
    slots, _ = _unpack(shard["slots"], np.uint32)
    sort_keys = slots.astype(np.uint64) << np.uint64(32) | np.arange(
        len(slots), dtype=np.uint64
    )
    order = np.sort(sort_keys).astype(np.uint32)
    group_ids = np.empty(len(slots), np.int64)
    group_ids[order] = run_start_mask(slots[order]).cumsum()
    totals = np.bincount(group_ids, _unpack(shard["counts"], np.uint16)[0])[group_ids]
    return _build_frequency_responses(shard, totals, _SHARD_SLOTS)


def _build_frequency_responses(
    rows: pa.Table, totals: np.ndarray, shard_size: int
) -> pa.Table:
    """Return each row's slots that occur more than once, along with their ``totals``."""
    (slots, bounds), repeated = _unpack(
        rows["slots"], _slot_dtype(shard_size)
    ), np.flatnonzero(totals > 1)
    bounds = repeated.searchsorted(bounds)
    return (
        rows.select(["pack", "shard"])
        .append_column("slots", _pack(slots[repeated], bounds))
        .append_column(
            "counts", _pack(_saturating_cast(totals[repeated], np.uint32), bounds)
        )
        .filter(np.diff(bounds) > 0)
    )


def _build_profile(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> tuple | None:
    size = len(shingles)
    n_private = int(np.count_nonzero(frequencies == 1))
    n_prefix = size - math.ceil(threshold * size) + 1 - n_private
    if n_prefix <= 0 or not size:
        return None
    n_leading = size - math.ceil(2 * threshold / (1 + threshold) * size) + 1 - n_private
    shared = shingles[np.argsort(frequencies, kind="stable")[n_private:]].view(np.int64)
    set_id = hashlib.sha256(shingles).digest()[:16]
    prefix = shared[:n_prefix]
    return (
        set_id,
        shared.tobytes(),
        prefix,
        n_leading,
        n_private / size,
        shared.min(),
        shared.max(),
    )


def _saturating_cast(counts: np.ndarray, dtype: type) -> np.ndarray:
    return np.minimum(counts, np.iinfo(dtype).max).astype(dtype)


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [(bounds * values.itemsize).astype(np.int32), values]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return values, offsets(pc.binary_length(column).to_numpy()) // values.itemsize
