"""Language-independent, document-level statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tripleframe.llm.frames import block_udf
from tripleframe.llm.words import (
    Words,
    run_start_mask,
    segment_sums,
    to_utf8_bytes,
    window_hashes,
)

_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": _PUNCTUATION,
    "symbol_share": "".join(
        char for char in string.punctuation if char not in _PUNCTUATION
    ),
}
_CLASS_OF_BYTE = bytes(
    sum(
        class_id
        for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
        if chr(byte) in chars
    )
    for byte in range(256)
)
_REPETITION_STATISTICS = (
    "distinct_word_share",
    "top_word_share",
    "repeated_phrase_share",
    "duplicate_line_share",
    "words_per_line",
)
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3

STATISTIC_NAMES = (
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    *_CHARACTER_CLASSES,
    *_REPETITION_STATISTICS,
)


def text_statistics(text: Column) -> Column:
    """Return a struct of the doubles in ``STATISTIC_NAMES``. All are 0 for a text without words."""
    return block_udf(
        _compute_block_statistics,
        ", ".join(f"{name} double" for name in STATISTIC_NAMES),
    )(text)


def _compute_block_statistics(block: pa.Array) -> pa.Array:
    texts = to_utf8_bytes(block)
    words = Words(texts)
    lengths = words.ends - words.starts
    safe_word_counts = np.maximum(words.counts, 1)
    word_bytes = segment_sums(lengths, words.bounds)
    short_word_counts = segment_sums(lengths <= _SHORT_WORD_BYTES, words.bounds)
    columns = [
        words.counts.astype(float),
        word_bytes / safe_word_counts,
        short_word_counts / safe_word_counts,
    ]

    byte_classes = np.frombuffer(words.data.translate(_CLASS_OF_BYTE), np.uint8)
    for class_id in range(1, len(_CHARACTER_CLASSES) + 1):
        counts = np.diff(
            np.flatnonzero(byte_classes == class_id).searchsorted(words.text_starts)
        )
        columns.append(counts / np.maximum(word_bytes, 1))

    word_hashes = words.hashes()
    phrase_hashes = window_hashes(word_hashes, _PHRASE_WORDS)
    repetition_stats = np.zeros((len(_REPETITION_STATISTICS), len(texts)))
    for row in np.flatnonzero(words.counts):
        start, end = words.bounds[row : row + 2]
        row_phrase_hashes = phrase_hashes[start : max(start, end - _PHRASE_WORDS + 1)]
        repetition_stats[:, row] = _repetition_statistics(
            texts[row], word_hashes[start:end], row_phrase_hashes
        )
    return pa.StructArray.from_arrays([*columns, *repetition_stats], STATISTIC_NAMES)


def _repetition_statistics(
    text: bytes, word_hashes: np.ndarray, phrase_hashes: np.ndarray
) -> tuple[float, ...]:
    word_frequencies = np.bincount(run_start_mask(np.sort(word_hashes)).cumsum())[1:]
    n_repeated_phrases = len(phrase_hashes) - np.count_nonzero(
        run_start_mask(np.sort(phrase_hashes))
    )
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(word_frequencies) / len(word_hashes),
        word_frequencies.max() / len(word_hashes),
        n_repeated_phrases / max(len(phrase_hashes), 1),
        1 - len(set(lines)) / len(lines),
        len(word_hashes) / len(lines),
    )
