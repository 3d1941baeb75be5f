"""Align two tokenizations of the same texts to transfer token-level labels or weights.

For each text and tokenizer, a dictionary maps cumulative byte end offsets to token indexes. The
sorted offsets common to both split the two id lists into groups that decode to the same bytes.
Within a group, every token is linked to all tokens on the other side. Links are expanded over
distinct ids and weighted by count, so even a group that spans its whole text stays cheap.
There is no shuffle; only the two vocabularies are broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripleframe.llm import bpe, piece_bpe
from tripleframe.llm.frames import PortableBroadcast, add_columns_by_block
from tripleframe.llm.piece_model import PieceModel
from tripleframe.llm.words import (
    to_list_array,
    block_slices,
    list_bounds,
    concat_ranges,
    run_start_mask,
    segment_sums,
)

COLUMN_TYPES = {
    **dict.fromkeys(["a_ids", "b_ids", "a_sizes", "b_sizes"], "array<int>"),
    "groups": "string",
    **dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], "long"),
    **dict.fromkeys(["pairs", "pair_links"], "array<long>"),
}

_TOKENS_PER_BATCH = 2**17
# The prefix of an id in ``groups``: start of text, within a side, start of side B, new group.
_SEPARATORS = ("", ",", "|", ";")


@dataclass(frozen=True)
class Tokenizer:
    """``encode`` returns ids whose ``spellings`` should concatenate to a space plus the text."""

    encode: Callable[[pa.Array], pa.ListArray]
    spellings: pa.Array

    @staticmethod
    def byte_level(vocabulary: bpe.Vocabulary) -> "Tokenizer":
        """Build a byte-level tokenizer that treats special token strings as plain text."""
        plain_vocab = replace(vocabulary, added={})
        return Tokenizer(
            lambda texts: bpe.encode_block(_prepend_space(texts), plain_vocab),
            plain_vocab.spellings,
        )

    @staticmethod
    def sentence_pieces(model: PieceModel) -> "Tokenizer":
        prefix_space_model = replace(model, adds_space=True)
        return Tokenizer(
            lambda texts: piece_bpe.encode_block(texts, prefix_space_model),
            model.spellings,
        )


def align_tokens(
    documents: DataFrame,
    a: Tokenizer,
    b: Tokenizer,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
) -> DataFrame:
    """Tokenize each ``text``, prefixed with a space, with both tokenizers and add ``columns``:

    a_ids, b_ids: the token ids.
    a_sizes, b_sizes: the number of tokens in each group, in order.
    groups: the alignment as a string, such as ``a1,a2|b1;a3|b2,b3``.
    n_a, n_b, n_groups, n_links: the token, group and link counts.
    pairs, pair_links: the linked id pairs, ascending, as ``a << 32 | b``, and their link counts.

    A text has no tokens if it is null or empty, or if either tokenization is lossy. Rows are
    aligned independently, so duplicate rows get identical results. All other columns pass through,
    unless an output column of the same name replaces them. Texts are never truncated, and empty
    input returns no rows.
    """
    token_ids = range(max(len(a.spellings), len(b.spellings)))
    labels = pa.array(
        [
            f"{separator}{token_id}"
            for token_id in token_ids
            for separator in _SEPARATORS
        ]
    )
    broadcast = PortableBroadcast(documents.sparkSession, (a, b, labels))

    def align_block(texts: pa.Array) -> list[pa.Array]:
        *tokenizers, id_labels = broadcast.value
        a_tokens, b_tokens = _tokenize_lossless(texts, tokenizers)
        slices = block_slices(a_tokens, _TOKENS_PER_BATCH)
        results = [
            _align(a_tokens[block], b_tokens[block], id_labels) for block in slices
        ]
        return [
            pa.concat_arrays([result[name] for result in results]) for name in columns
        ]

    added_schema = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)
    return add_columns_by_block(documents, "text", align_block, added_schema)


class _GroupedTokens(NamedTuple):
    """The flattened token ``ids`` of a batch of texts, with group boundary offsets in ``cuts``."""

    ids: np.ndarray
    cuts: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.cuts)

    def distinct_ids(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct (group, id) pairs and their counts."""
        group_indices = np.repeat(np.arange(len(self.cuts) - 1), self.sizes)
        keys, counts = np.unique(group_indices << 32 | self.ids, return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, counts


def _tokenize_lossless(
    texts: pa.Array, tokenizers: Sequence[Tokenizer]
) -> list[pa.ListArray]:
    """Return token ``id`` and ``size`` per tokenizer, for texts that round-trip in all of them."""
    encoded = [
        (tokenizer.encode(texts), tokenizer.spellings) for tokenizer in tokenizers
    ]
    is_lossless = pc.greater(pc.binary_length(texts), 0)
    expected = _prepend_space(texts).cast(pa.binary())
    for id_lists, spellings in encoded:
        decoded = pc.binary_join(
            to_list_array(spellings.take(id_lists.flatten()), list_bounds(id_lists)),
            b"",
        )
        is_lossless = pc.and_(is_lossless, pc.equal(decoded, expected))
    valid_indices = pc.if_else(is_lossless, np.arange(len(texts)), None)

    def with_byte_sizes(id_lists: pa.ListArray, spellings: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(spellings).take(id_lists.flatten())
        tokens = pc.make_struct(id_lists.flatten(), sizes, field_names=["id", "size"])
        return to_list_array(tokens, list_bounds(id_lists))

    return [
        with_byte_sizes(id_lists.take(valid_indices), spellings)
        for id_lists, spellings in encoded
    ]


def _align(
    a_tokens: pa.ListArray, b_tokens: pa.ListArray, labels: pa.Array
) -> dict[str, pa.Array]:
    a_bounds = list_bounds(a_tokens)
    b_bounds = list_bounds(b_tokens)
    a, b, group_bounds = _split_into_groups(a_tokens, b_tokens)
    pairs, pair_links = _links(a, b, group_bounds)
    return {
        "a_ids": to_list_array(a.ids, a_bounds),
        "b_ids": to_list_array(b.ids, b_bounds),
        "a_sizes": to_list_array(a.sizes.astype(np.int32), group_bounds),
        "b_sizes": to_list_array(b.sizes.astype(np.int32), group_bounds),
        "groups": _format_groups(a, b, a_bounds + b_bounds, labels),
        "n_a": pa.array(np.diff(a_bounds)),
        "n_b": pa.array(np.diff(b_bounds)),
        "n_groups": pa.array(np.diff(group_bounds)),
        "n_links": pa.array(segment_sums(a.sizes * b.sizes, group_bounds)),
        "pairs": pairs,
        "pair_links": pair_links,
    }


def _split_into_groups(
    a: pa.ListArray, b: pa.ListArray
) -> tuple[_GroupedTokens, _GroupedTokens, np.ndarray]:
    """Split both sides at common token end offsets. Also return each text's group offsets."""

    def iter_end_offset_maps(tokens: pa.ListArray):
        end_offsets = np.cumsum(
            tokens.flatten().field("size").to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(list_bounds(tokens).tolist()):
            yield dict(zip(end_offsets[start:stop].tolist(), count(start + 1)))

    a_cuts, b_cuts, group_bounds = [0], [0], [0]
    for a_index, b_index in zip(iter_end_offset_maps(a), iter_end_offset_maps(b)):
        common_offsets = sorted(a_index.keys() & b_index.keys())
        a_cuts += map(a_index.get, common_offsets)
        b_cuts += map(b_index.get, common_offsets)
        group_bounds.append(len(a_cuts) - 1)
    a_ids, b_ids = (tokens.flatten().field("id").to_numpy() for tokens in (a, b))
    return (
        _GroupedTokens(a_ids, _to_int64_array(a_cuts)),
        _GroupedTokens(b_ids, _to_int64_array(b_cuts)),
        _to_int64_array(group_bounds),
    )


def _links(
    a: _GroupedTokens, b: _GroupedTokens, group_bounds: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each text's distinct linked id pairs and the link count of each pair."""
    (a_group, a_id, a_counts), (b_group, b_id, b_counts) = (
        a.distinct_ids(),
        b.distinct_ids(),
    )
    fanout = np.bincount(b_group)[a_group]
    left = np.repeat(np.arange(len(a_id)), fanout)
    right = concat_ranges(np.flatnonzero(run_start_mask(b_group))[a_group], fanout)
    text_indices = np.repeat(np.arange(len(group_bounds) - 1), np.diff(group_bounds))[
        a_group
    ]

    shape = (len(group_bounds), a_id.max(initial=0) + 1, b_id.max(initial=0) + 1)
    keys = np.ravel_multi_index((text_indices[left], a_id[left], b_id[right]), shape)
    order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    link_counts = segment_sums(
        (a_counts[left] * b_counts[right])[order], np.append(run_starts, len(keys))
    )
    text_indices, a_id, b_id = np.unravel_index(keys[order[run_starts]], shape)
    bounds = text_indices.searchsorted(np.arange(len(group_bounds)))
    return to_list_array(a_id << 32 | b_id, bounds), to_list_array(link_counts, bounds)


def _format_groups(
    a: _GroupedTokens, b: _GroupedTokens, bounds: np.ndarray, labels: pa.Array
) -> pa.Array:
    """Format both sides, interleaved by group. ``bounds`` are text offsets in the combined ids."""
    ids = np.empty(bounds[-1], np.int32)
    a_starts = a.cuts[:-1] + b.cuts[:-1]
    b_starts = a.cuts[1:] + b.cuts[:-1]
    ids[concat_ranges(a_starts, a.sizes)], ids[concat_ranges(b_starts, b.sizes)] = (
        a.ids,
        b.ids,
    )
    separators = np.full(len(ids) + 1, _SEPARATORS.index(","), np.int32)
    for positions, separator in ((b_starts, "|"), (a_starts, ";"), (bounds, "")):
        separators[positions] = _SEPARATORS.index(separator)
    formatted_ids = labels.take(ids * len(_SEPARATORS) + separators[:-1])
    return pc.binary_join(to_list_array(formatted_ids, bounds), "")


def _prepend_space(texts: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(texts, 0, 0, " ")


def _to_int64_array(values: list[int]) -> np.ndarray:
    return np.fromiter(values, np.int64, len(values))
