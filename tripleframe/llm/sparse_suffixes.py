"""Remove repeated passages with a sparse suffix array.

Only suffixes that start at a minimiser are retained. They are sorted globally by their words, each
is compared with its neighbour, and matches are extended to the left and right. A suffix stores only
the words of its own walk (the span covered by the windows that share its minimiser), since a longer
repeat is the union of such matches.

The sort is a range shuffle whose key ends with the suffix's position. This avoids skew: even a
passage shared by a third of the corpus is spread over as many tasks as its size requires.

Adjacent suffixes have the longest match to the right, but a non-adjacent suffix may have a longer
match to the left. Where two neighbours diverge on the left, the windows that extend past the
mismatch are therefore unresolved (*open*) and are matched against each other by SHA-256 digest.
This makes the result exact.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripleframe.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_texts,
    transform_partitions,
)
from tripleframe.llm.minimisers import remove_spans, shared_walks, attach_findings
from tripleframe.operators.joins import splittable_join
from tripleframe.session import default_settings
from tripleframe.storage import materialize, release

# The driver samples sort keys to pick range bounds. These keys are long, and a small sample suffices.
_SORT_SETTINGS = {"spark.sql.execution.rangeExchange.sampleSizePerPartition": "10"}
_SUFFIX_SCHEMA = f"ahead binary, behind binary, {KEY_SCHEMA}, anchor int"
_FINDING_SCHEMA = f"{KEY_SCHEMA}, start int, end int, open_digest binary, border struct<{_SUFFIX_SCHEMA}>"


class _Suffix(NamedTuple):
    """The words starting at an anchor, and the preceding words reversed. Each ends with a space."""

    ahead: bytes
    behind: bytes
    id: int
    tag: int
    anchor: int

    def finding(self, left: int, right: int, open_digest: bytes | None = None) -> tuple:
        return (
            self.id,
            self.tag,
            self.anchor - left,
            self.anchor + right,
            open_digest,
            None,
        )


def remove_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that occurs more than once.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as
    word offsets from ``start`` to ``end`` (exclusive), and ``kept_text``, the remaining words
    joined by single spaces.

    All occurrences are removed, including those within one document, so no tie-breaking is needed
    and duplicate rows count as repeats of each other. Words are compared without normalisation.
    Nothing is removed from texts shorter than ``min_words``, and null text is treated as empty.
    Null and duplicate ``doc_id`` values are preserved, and other columns are ignored. Texts are
    never truncated, and empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("A passage needs at least one word")
    texts = select_keyed_texts(documents)
    fields = ["start", "anchor", "end"]
    walks = shared_walks(texts, min_words)
    candidates = attach_findings(texts, walks, fields).select(
        *KEY_COLUMNS,
        col("text").cast("binary"),
        *(f"findings.{field}" for field in fields),
    )
    suffixes = materialize(
        transform_partitions(candidates, _extract_suffixes, _SUFFIX_SCHEMA)
    )
    release(walks)

    def find_matches(sorted_suffixes: DataFrame, compare_fn: Callable) -> DataFrame:
        transform = partial(compare_fn, min_words=min_words)
        return materialize(
            transform_partitions(sorted_suffixes, transform, _FINDING_SCHEMA)
        )

    with default_settings(documents.sparkSession, _SORT_SETTINGS):
        local_findings = find_matches(
            suffixes.orderBy(*suffixes.columns), _compare_neighbours
        )
    # Use each partition's first and last rows to compare neighbours across partition boundaries.
    boundary_suffixes = (
        local_findings.dropna(subset="border").select("border.*").repartition(1)
    )
    boundary_findings = find_matches(
        boundary_suffixes.sortWithinPartitions(*suffixes.columns),
        _compare_partition_boundaries,
    )
    spans = materialize(
        _resolve_findings(
            local_findings.union(boundary_findings)
            .filter("border IS NULL")
            .drop("border")
        )
    )
    release(suffixes, local_findings, boundary_findings)
    return remove_spans(texts, spans)


def _resolve_findings(findings: DataFrame) -> DataFrame:
    """Return the neighbour matches plus the unresolved windows found at two or more positions."""
    windows = findings.dropna(subset="open_digest")
    repeated_digests = (
        windows.distinct()
        .groupBy("open_digest")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    repeated_windows = splittable_join(
        windows, repeated_digests, ["open_digest"], "left_semi"
    )
    return (
        findings.filter("open_digest IS NULL")
        .unionByName(repeated_windows)
        .drop("open_digest")
    )


def _extract_suffixes(suspects: Iterator[tuple]) -> Iterator[tuple]:
    for *key, text, starts, anchors, ends in suspects:
        words = text.split()
        for start, anchor, end in zip(starts, anchors, ends):
            ahead = words[anchor:end]
            behind = words[start:anchor][::-1]
            yield b" ".join([*ahead, b""]), b" ".join([*behind, b""]), *key, anchor


def _compare_neighbours(rows: Iterator[tuple], min_words: int) -> Iterator[tuple]:
    """Yield matches and unresolved windows of sorted suffixes, then the first and last suffix."""
    suffixes = map(_Suffix._make, rows)
    first = previous = next(suffixes, None)
    if first is None:
        return
    # A pair's unresolved windows matter only as far as a third suffix on either side matches it.
    # Suffixes outside this partition are unknown, so conservatively assume that they match.
    pending = None
    prev_right_lcp = min_words
    prev_match = None
    for suffix in suffixes:
        right_lcp = _common_prefix_length(previous.ahead, suffix.ahead)
        left_lcp = (
            _common_prefix_length(previous.behind, suffix.behind) if right_lcp else 0
        )
        if pending:
            yield from _unresolved_windows(*pending, right_lcp, min_words)
        if left_lcp + right_lcp >= min_words:
            if prev_match != (left_lcp, right_lcp):
                yield previous.finding(left_lcp, right_lcp)
            yield suffix.finding(left_lcp, right_lcp)
        diverges_left = right_lcp and previous.behind != suffix.behind
        pending = (
            ((previous, suffix), left_lcp, right_lcp, prev_right_lcp)
            if diverges_left
            else None
        )
        previous = suffix
        prev_right_lcp = right_lcp
        prev_match = (left_lcp, right_lcp)
    if pending:
        yield from _unresolved_windows(*pending, min_words, min_words)
    for boundary_suffix in (first,) if previous is first else (first, previous):
        yield None, None, None, None, None, tuple(boundary_suffix)


def _compare_partition_boundaries(
    rows: Iterator[tuple], min_words: int
) -> Iterator[tuple]:
    """Compare each pair in isolation, since the surrounding rows are not its global neighbours."""
    for pair in pairwise(rows):
        yield from _compare_neighbours(iter(pair), min_words)


def _unresolved_windows(
    pair: tuple[_Suffix, _Suffix],
    left_lcp: int,
    right_lcp: int,
    prev_right_lcp: int,
    next_right_lcp: int,
    min_words: int,
) -> Iterator[tuple]:
    """Yield a pair's windows that match on the right but extend past its common left context."""
    min_left = max(
        left_lcp + 1, min_words - min(right_lcp, max(prev_right_lcp, next_right_lcp))
    )
    for suffix in pair:
        if min_left <= (max_left := suffix.behind.count(b" ")):
            words = suffix.behind.split()[::-1] + suffix.ahead.split()
            for n_left in range(min_left, max_left + 1):
                window = b" ".join(
                    words[max_left - n_left : max_left - n_left + min_words]
                )
                yield suffix.finding(
                    n_left, min_words - n_left, hashlib.sha256(window).digest()
                )


def _common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length, in words, of the longest common prefix (LCP) of two word sequences."""
    length = min(len(a), len(b))
    if a != b:
        difference = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
        length -= (difference.bit_length() + 7) // 8
    return a.count(b" ", 0, length)
