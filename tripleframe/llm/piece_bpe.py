"""SentencePiece BPE encoding and decoding using vectorised merge rounds.

Each task concatenates the distinct words from a few megabytes of text into one flat symbol array.
Each round finds the lowest pair rank in every word, merges those pairs left to right in all words
at once, and compacts the arrays, until no mergeable pair remains. There is no shuffle; only the
model is broadcast.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripleframe.llm.frames import PortableBroadcast, add_columns_by_block
from tripleframe.llm.piece_model import (
    CONTROL,
    NO_MERGE,
    NORMAL,
    SPACE_MARK,
    PieceModel,
    pair_key,
)
from tripleframe.llm.words import (
    to_list_array,
    list_bounds,
    offsets,
    concat_ranges,
    to_utf8_bytes,
)

_SPACE = ord(" ")


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without BOS or EOS ids.

    Null or empty texts have no tokens. Control piece names are treated as plain text, U+2581 as a
    space, and each invalid UTF-8 byte as U+FFFD. Among pairs with equal scores, the leftmost merges
    first. Rows are encoded independently, so duplicate rows get the same tokens. An existing
    ``token_ids`` column is replaced, and all others pass through. Texts are never truncated, and
    empty input returns no rows.
    """
    broadcast_model = PortableBroadcast(documents.sparkSession, model)
    return add_columns_by_block(
        documents,
        "text",
        lambda texts: [encode_block(texts, broadcast_model.value)],
        "token_ids array<int>",
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, replacing any existing column of that name.

    Null lists, control pieces, and null or out-of-vocabulary ids produce no text. Each byte piece
    that is not part of a valid character becomes U+FFFD. Lists are never truncated, duplicate rows
    and other columns pass through, and empty input returns no rows.
    """
    broadcast_model = PortableBroadcast(encoded.sparkSession, model)
    return add_columns_by_block(
        encoded,
        "token_ids",
        lambda token_lists: [decode_block(token_lists, broadcast_model.value)],
        "decoded string",
    )


def round_trip(
    documents: DataFrame, model: PieceModel, as_text: bool = False
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one Python worker instead of two, and add ``n_tokens``.

    If ``as_text`` is true, ``token_ids`` is a comma-separated string of decimal ids.
    """
    broadcast_model = PortableBroadcast(documents.sparkSession, model)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        token_lists = encode_block(texts, broadcast_model.value)
        ids = (
            pc.binary_join(token_lists.cast(pa.list_(pa.string())), ",")
            if as_text
            else token_lists
        )
        return [
            ids,
            token_lists.value_lengths().cast(pa.int64()),
            decode_block(token_lists, broadcast_model.value),
        ]

    output_schema = f"token_ids {'string' if as_text else 'array<int>'}, n_tokens long, decoded string"
    return add_columns_by_block(documents, "text", encode_and_decode, output_schema)


def encode_block(texts: pa.Array, model: PieceModel) -> pa.ListArray:
    """Encode a block of texts into token id lists. Each distinct word is encoded only once."""
    prefix = b" " * model.adds_space
    space_mark = SPACE_MARK.encode()
    normalised = [
        text and prefix + _replace_invalid_utf8(text).replace(space_mark, b" ")
        for text in to_utf8_bytes(texts)
    ]
    data = b"".join(normalised)
    text_bounds = offsets([len(text) for text in normalised])
    word_bounds = _word_boundaries(
        np.frombuffer(data, np.uint8), text_bounds, _space_period(model)
    )
    buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_bounds) - 1, buffers
    ).dictionary_encode()

    tokens, bounds = _encode_words(words.dictionary, model)
    word_ids = words.indices.to_numpy()
    lengths = np.diff(bounds)[word_ids]
    token_bounds = offsets(lengths)[word_bounds.searchsorted(text_bounds)]
    return to_list_array(tokens[concat_ranges(bounds[word_ids], lengths)], token_bounds)


def decode_block(token_lists: pa.Array, model: PieceModel) -> pa.Array:
    """Decode a block of token id lists into texts."""
    ids = token_lists.flatten().fill_null(-1).to_numpy()
    in_vocab = (ids >= 0) & (ids < len(model.kinds))
    ids = ids[in_vocab]
    bounds = offsets(in_vocab)[list_bounds(token_lists)]
    is_control = model.kinds[ids] == CONTROL

    # Split at control pieces, since a multi-byte character cannot span one.
    segment_bounds = np.union1d(bounds, np.flatnonzero(is_control))
    segments = pc.binary_join(
        to_list_array(model.spellings.take(ids), segment_bounds), b""
    ).to_pylist()
    valid_segments = pa.array(
        [_replace_invalid_utf8(segment) for segment in segments], pa.binary()
    )
    texts = pc.binary_join(
        to_list_array(valid_segments, segment_bounds.searchsorted(bounds)), b""
    )

    # Strip the prefix space added during encoding, but only if it comes from a normal piece.
    first_kinds = np.append(model.kinds[ids[~is_control]], CONTROL)[
        offsets(~is_control)[bounds[:-1]]
    ]
    has_prefix_space = pc.and_(
        pc.starts_with(texts, " "), (first_kinds == NORMAL) & model.adds_space
    )
    return pc.if_else(
        has_prefix_space, pc.binary_replace_slice(texts, 0, 1, ""), texts
    ).cast(pa.string())


def merge_words(
    symbols: np.ndarray, is_word_start: np.ndarray, model: PieceModel
) -> np.ndarray:
    """Apply BPE merges to the words delimited by ``is_word_start`` until no merge applies.

    Each token is stored at the position of its first symbol; its other positions hold -1.
    """
    tokens, positions = np.full(len(symbols), -1, np.int32), np.arange(len(symbols))
    lengths = np.diff(np.flatnonzero(is_word_start), append=len(symbols))
    symbols, is_word_end = symbols.copy(), np.roll(is_word_start, -1)
    ranks = _pair_ranks(symbols, np.roll(symbols, -1), is_word_end, model)
    while len(symbols):
        starts = offsets(lengths)[:-1]
        min_ranks = np.minimum.reduceat(ranks, starts)
        is_active = np.repeat(min_ranks != NO_MERGE, lengths)
        tokens[positions[~is_active]] = symbols[~is_active]

        merge_idx = _leftmost_non_overlapping(
            np.flatnonzero(is_active & (ranks == np.repeat(min_ranks, lengths)))
        )
        word_idx = starts.searchsorted(merge_idx, "right") - 1
        merged = model.merges[pair_key(symbols[merge_idx], symbols[merge_idx + 1])]
        prev_symbols = np.where(
            np.diff(merge_idx, prepend=-3) == 2,
            np.roll(merged, 1),
            symbols[merge_idx - 1],
        )
        left_ranks = _pair_ranks(
            prev_symbols, merged, is_word_end[merge_idx - 1], model
        )
        right_ranks = _pair_ranks(
            merged,
            symbols.take(merge_idx + 2, mode="clip"),
            is_word_end[merge_idx + 1],
            model,
        )

        # If a merge creates a pair that takes priority, defer the word's remaining merges.
        preemption_counts = offsets(
            np.minimum(left_ranks, right_ranks) <= min_ranks[word_idx]
        )
        can_merge = (
            preemption_counts[:-1] == preemption_counts[word_idx.searchsorted(word_idx)]
        )
        merge_idx = merge_idx[can_merge]
        symbols[merge_idx], is_word_end[merge_idx], is_active[merge_idx + 1] = (
            merged[can_merge],
            is_word_end[merge_idx + 1],
            False,
        )
        ranks[merge_idx] = right_ranks[can_merge]
        ranks[
            np.where(np.diff(merge_idx, prepend=-3) == 2, merge_idx - 2, merge_idx - 1)
        ] = left_ranks[can_merge]

        lengths = (lengths - np.bincount(word_idx[can_merge], minlength=len(lengths)))[
            min_ranks != NO_MERGE
        ]
        symbols, ranks, is_word_end, positions = (
            array[is_active] for array in (symbols, ranks, is_word_end, positions)
        )
    return tokens


def _pair_ranks(
    left: np.ndarray, right: np.ndarray, crosses_boundary: np.ndarray, model: PieceModel
) -> np.ndarray:
    return np.where(
        crosses_boundary, NO_MERGE, model.ranks[model.merges[pair_key(left, right)]]
    )


def _leftmost_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair from the left in each run of consecutive (overlapping) positions."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) == 1, 0, positions)
    )
    return positions[(positions - run_start) % 2 == 0]


def _encode_words(words: pa.Array, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat token array for all words, and each word's offsets into it."""
    bounds = offsets(pc.binary_length(words).to_numpy())
    data = np.frombuffer(words.buffers()[2], np.uint8, bounds[-1])
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    is_lead_byte = (data & 0xC0) != 0x80
    piece_ids = model.characters[code_points][np.cumsum(is_lead_byte) - 1]
    # An in-vocabulary character is one symbol. Others use byte fallback: one symbol per byte.
    is_symbol = is_lead_byte | (piece_ids < 0)
    symbols = np.where(piece_ids < 0, model.byte_ids[data], piece_ids)[is_symbol]
    bounds = offsets(is_symbol)[bounds]

    # Also split between symbols that no piece spans, so text without spaces yields short words.
    is_word_start = model.neighbours[pair_key(np.roll(symbols, 1), symbols)] == 0
    is_word_start[bounds[:-1]] = True
    tokens = merge_words(symbols, is_word_start, model)
    return tokens[tokens >= 0], offsets(tokens >= 0)[bounds]


def _word_boundaries(
    data: np.ndarray, text_bounds: np.ndarray, period: int | None
) -> np.ndarray:
    """Return each word's start offset, including leading spaces, and the last word's end offset."""
    space_edges = np.flatnonzero(np.diff(data == _SPACE, prepend=False, append=False))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_edges[0::2]] = is_boundary[text_bounds] = True
    if period is not None:
        # Space-only pieces tie in rank, so a run would take one round per space. Pre-split the
        # start of the run to avoid that.
        starts = np.flatnonzero(
            is_boundary[:-2] & (data[:-1] == _SPACE) & (data[1:] == _SPACE)
        )
        ends = np.minimum(
            *(
                stops[stops.searchsorted(starts + 1)]
                for stops in (space_edges, text_bounds)
            )
        )
        split_counts = np.maximum((ends - starts) // period - 3, 0)
        is_boundary[
            np.repeat(starts, split_counts)
            + period * concat_ranges(np.ones_like(starts), split_counts)
        ] = True
    return np.flatnonzero(is_boundary)


def _space_period(model: PieceModel) -> int | None:
    """Return the longest space-only piece's length, if long space runs encode as repeats of it."""
    lengths = pc.binary_length(model.spellings)
    max_length = pc.max(
        lengths.filter(pc.match_substring_regex(model.spellings, r"\A +\z"))
    ).as_py()
    space_run = model.characters[np.full(3 * max_length, _SPACE)]
    tokens = merge_words(space_run, np.arange(len(space_run)) == 0, model)
    return max_length if np.count_nonzero(tokens >= 0) == 3 else None


def _replace_invalid_utf8(text: bytes) -> bytes:
    """Replace each invalid UTF-8 byte in ``text`` with its own U+FFFD."""
    try:
        text.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "�", text.decode(errors="surrogateescape")
        ).encode()
    return text
