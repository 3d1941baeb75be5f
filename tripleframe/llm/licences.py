"""Detect licence texts and notices using the Dice coefficient over word bigrams.

A notice is usually a small part of a document, so templates are compared with passages. Bigrams
are treated as multisets. For a threshold t, a passage can match a template of n bigrams only if it
shares at least n * t / (2 - t) of them and has at most n * (2 - t) / t. These size bounds follow
from the threshold, so they cause no false negatives. They prune nearly all text, and most templates
for the remainder, before any coefficient is computed. The scan is a single pass with no shuffle.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from tripleframe.llm.frames import (
    PortableBroadcast,
    arrow_type,
    block_udf,
    text_or_empty,
)
from tripleframe.llm.licence_templates import default_templates
from tripleframe.llm.words import Words, run_start_mask, to_utf8_bytes, window_hashes

_MATCHES_SCHEMA = "array<struct<licence: string, dice: double, start: int, end: int>>"
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# UTF-8 encoded Latin-1 symbols and general punctuation, e.g. the copyright sign and curly quotes.
_UNICODE_PUNCTUATION_PATTERN = re.compile(rb"\xc2[\x80-\xbf]|\xe2\x80[\x80-\xbf]")
_SPELLING_REPLACEMENTS = {b"licenc": b"licens", b"https ": b"http "}
_DECIMAL_PATTERN = re.compile(rb"\.(?<=\d\.)(\d+)")
_VERSION_PREFIX_PATTERN = re.compile(rb" v *(?=\d)")
_REQUIRED_PHRASE_PATTERN = re.compile(r"\[\[(.*?)]]", re.DOTALL)
_EPSILON = 1e-9


class _Template(NamedTuple):
    """A compiled template. ``phrases`` holds the required bigram sequences, as bytes."""

    licence: str
    bigrams: np.ndarray
    phrases: list[bytes]
    min_overlap: int
    max_size: int


class _Match(NamedTuple):
    """A matched passage. ``evidence`` is the number of shared bigrams minus unshared ones."""

    evidence: int
    dice: float
    licence: str
    start: int
    end: int


def scan_licences(
    documents: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Add ``licence_matches``, sorted best first, and the top match's ``licence`` (null if none).

    ``templates`` are (licence, text) pairs. In the text, ``[[a phrase]]`` marks a phrase of two or
    more words, such as the name and version, that a match must contain verbatim. Each match has the
    ``licence``, its ``dice`` score, and the range [``start``, ``end``) of normalised words. It may
    contain as many extra words, such as a copyright holder's name, as the threshold allows. Case,
    punctuation and whitespace are ignored. When matches overlap, the better one is kept; ties are
    broken by position, then by licence name.

    Null or empty texts have no matches. Rows are scanned independently, so duplicate rows get the
    same matches. Existing columns with either output name are replaced, and all others pass
    through. Texts are never truncated, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    scanner = _Scanner(
        default_templates() if templates is None else templates, threshold
    )
    broadcast_scanner = PortableBroadcast(documents.sparkSession, scanner)
    matches = block_udf(
        lambda texts: broadcast_scanner.value.scan(texts), _MATCHES_SCHEMA
    )(text_or_empty())
    top_licence = get("licence_matches", 0)["licence"]
    return documents.withColumn("licence_matches", matches).withColumn(
        "licence", top_licence
    )


def normalise(text: bytes) -> bytes:
    """Lowercase, strip punctuation, unify spellings and collapse version numbers to one word."""
    text = _DECIMAL_PATTERN.sub(
        lambda match: b"" if match[1] == b"0" else b"p" + match[1], text
    )
    text = _VERSION_PREFIX_PATTERN.sub(
        b" version ",
        _UNICODE_PUNCTUATION_PATTERN.sub(b" ", text).translate(_NORMALISATION_TABLE),
    )
    for variant, canonical in _SPELLING_REPLACEMENTS.items():
        text = text.replace(variant, canonical)
    return text


class _Scanner:
    def __init__(self, templates: Iterable[tuple[str, str]], threshold: float):
        self._threshold = threshold
        self._type = arrow_type(_MATCHES_SCHEMA)
        self._templates: list[_Template] = []
        self._uses: dict[int, Counter] = defaultdict(Counter)
        ratio = (2 - threshold) / threshold + _EPSILON
        for template_id, (licence, text) in enumerate(templates):
            bigrams, *phrases = map(
                _bigram_hashes, [text, *_REQUIRED_PHRASE_PATTERN.findall(text)]
            )
            if not all(map(len, [bigrams, *phrases])):
                raise ValueError(
                    f"A template or phrase of {licence} has fewer than two words"
                )
            required_phrases = [phrase.tobytes() for phrase in phrases]
            size_bounds = math.ceil(len(bigrams) / ratio), int(len(bigrams) * ratio)
            self._templates.append(
                _Template(licence, np.sort(bigrams), required_phrases, *size_bounds)
            )
            for bigram in bigrams.tolist():
                self._uses[bigram][template_id] += 1
        if not self._templates:
            raise ValueError("There are no templates")
        self._known = np.array(sorted(self._uses), np.uint64)
        posting_lists = [
            [self._templates[i] for i in self._uses[bigram]]
            for bigram in sorted(self._uses)
        ]
        self._least_overlap = np.array(
            [min(t.min_overlap for t in postings) for postings in posting_lists]
        )
        self._widest_gap = np.array(
            [
                max(t.max_size - t.min_overlap for t in postings)
                for postings in posting_lists
            ]
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words([normalise(text) for text in to_utf8_bytes(texts)])
        bigrams = window_hashes(words.hashes(), 2)
        matches_by_row = [[] for _ in texts]
        for row, start, end in self._stretches(words, bigrams):
            offset = start - int(words.bounds[row])
            matches_by_row[row] += _select_non_overlapping(
                self._matches(bigrams[start:end], offset)
            )
        ranked = (sorted(matches, key=_match_sort_key) for matches in matches_by_row)
        return pa.array(
            [[match._asdict() for match in matches] for matches in ranked], self._type
        )

    def _stretches(
        self, words: Words, bigrams: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return candidate segments: runs of known bigrams long enough for a template using them.

        A match has at most ``max_size - min_overlap`` bigrams that are not in its template. A run
        ends only where the next known bigram is beyond that gap for all of the run's bigrams, so no
        match is split.
        """
        positions, _ = words.windows(2)
        bigram_ids = self._known.searchsorted(bigrams[positions]) % len(self._known)
        is_known = self._known[bigram_ids] == bigrams[positions]
        positions = positions[is_known]
        bigram_ids = bigram_ids[is_known]
        rows = words.bounds.searchsorted(positions, "right") - 1
        max_next_positions = np.minimum(
            positions + self._widest_gap[bigram_ids] + 1, words.bounds[rows + 1] - 1
        )
        exceeds_gap = positions > np.roll(np.maximum.accumulate(max_next_positions), 1)
        first_idx = np.flatnonzero(run_start_mask(rows) | exceeds_gap)
        counts = np.diff(first_idx, append=len(positions))
        is_candidate = counts >= np.minimum.reduceat(
            self._least_overlap[bigram_ids], first_idx
        )
        first_idx, last_idx = (
            first_idx[is_candidate],
            (first_idx + counts - 1)[is_candidate],
        )
        return zip(
            rows[first_idx].tolist(),
            positions[first_idx].tolist(),
            (positions[last_idx] + 1).tolist(),
        )

    def _matches(self, segment: np.ndarray, offset: int) -> Iterator[_Match]:
        is_known = (
            self._known.take(self._known.searchsorted(segment), mode="clip") == segment
        )
        overlaps = Counter()
        for bigram, count in Counter(segment[is_known].tolist()).items():
            for template_id, template_count in self._uses[bigram].items():
                overlaps[template_id] += min(count, template_count)
        for template_id, overlap in overlaps.items():
            template = self._templates[template_id]
            if overlap >= template.min_overlap and _contains_required_phrases(
                segment, template
            ):
                yield from _find_best_passages(
                    segment, template, self._threshold, offset
                )


def _bigram_hashes(text: str) -> np.ndarray:
    return window_hashes(Words([normalise(text.encode())]).hashes(), 2)


def _contains_required_phrases(passage: np.ndarray, template: _Template) -> bool:
    return all(phrase in passage.tobytes() for phrase in template.phrases)


def _find_best_passages(
    segment: np.ndarray, template: _Template, threshold: float, offset: int
) -> Iterator[_Match]:
    """Yield the best passage meeting the threshold for each start the size bounds allow."""
    template_bigrams = template.bigrams
    template_size = len(template.bigrams)
    template_counts = template_bigrams.searchsorted(
        segment, "right"
    ) - template_bigrams.searchsorted(segment)
    # Multiset intersection: a bigram that occurs k times in the template counts as shared unless
    # the passage already contains k earlier occurrences.
    order = np.argsort(segment, kind="stable")
    kth_previous_rank = np.argsort(order) - template_counts
    kth_previous = order.take(kth_previous_rank, mode="clip")
    kth_previous[(kth_previous_rank < 0) | (segment[kth_previous] != segment)] = -1

    starts = np.flatnonzero(template_counts)
    max_overlaps = starts.searchsorted(starts + template.max_size) - np.arange(
        len(starts)
    )
    for start in starts[max_overlaps >= template.min_overlap].tolist():
        window = slice(start, start + template.max_size)
        if not _contains_required_phrases(segment[window], template):
            continue
        overlaps = np.cumsum(kth_previous[window] < start)
        total_sizes = template_size + np.arange(1, len(overlaps) + 1)
        phrase_ends = (
            segment[window].tobytes().index(phrase) + len(phrase)
            for phrase in template.phrases
        )
        min_length = max(phrase_ends, default=0) // segment.itemsize
        dice = np.where(
            total_sizes - template_size >= min_length, 2 * overlaps / total_sizes, 0
        )
        if dice[best_idx := int(dice.argmax())] >= threshold:
            evidence = int(3 * overlaps[best_idx] - total_sizes[best_idx])
            match_start = offset + start
            yield _Match(
                evidence,
                float(dice[best_idx]),
                template.licence,
                match_start,
                match_start + best_idx + 2,
            )


def _select_non_overlapping(matches: Iterable[_Match]) -> Iterator[_Match]:
    covered: set[int] = set()
    for match in sorted(matches, key=_match_sort_key):
        if covered.isdisjoint(positions := range(match.start, match.end)):
            covered.update(positions)
            yield match


def _match_sort_key(match: _Match) -> tuple:
    return -match.evidence, -match.dice, match.start, match.licence
