"""Byte-level BPE encoding and decoding with a pair occurrence index.

Each task pre-tokenizes its texts and concatenates the distinct pieces. The index maps each
mergeable pair to its positions in that array. Merges are applied in rank order, each at all its
positions at once, and only adjacent pairs are reindexed. Partitions are processed a few megabytes
at a time to bound memory. There is no shuffle; only the vocabulary is broadcast.
"""

import heapq
import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripleframe.llm.frames import PortableBroadcast, add_columns_by_block
from tripleframe.llm.pretokenizer import split_pieces
from tripleframe.llm.words import offsets, concat_ranges, run_start_mask

_SENTINEL = -1


@dataclass(frozen=True)
class Vocabulary:
    """The tokens of a byte-level BPE model, and its merges as (left, right, result) by rank."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    added: dict[str, int]

    @staticmethod
    def load(path: str) -> "Vocabulary":
        """Load a ``tokenizer.json``, ignoring its truncation, padding and post-processing."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_byte_level(config, path)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        token_bytes = {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        for token, token_id in vocab.items():
            if token_id not in token_bytes:
                token_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")

        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        ranks = np.arange(len(merges))
        rank_by_token = np.full(max(token_bytes) + 1, _SENTINEL)
        rank_by_token[merges[:, 2]] = ranks
        if (rank_by_token[merges[:, :2]] >= ranks[:, None]).any():
            raise ValueError(
                f"{path} has a merge that ranks before one of its parts is made"
            )
        return Vocabulary(
            pa.array(
                [
                    token_bytes.get(token_id, b"")
                    for token_id in range(len(rank_by_token))
                ]
            ),
            np.array([vocab[char] for char in alphabet], np.int64),
            merges,
            added_tokens,
        )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, replacing any existing one.

    A null or empty text has no tokens. Added tokens that appear in a text map to their own ids;
    none are inserted automatically. Rows are encoded independently, so duplicate rows get identical
    tokens, and all other columns pass through. Texts are never truncated, and empty input returns
    no rows.
    """
    broadcast = PortableBroadcast(documents.sparkSession, vocabulary)
    return add_columns_by_block(
        documents,
        "text",
        lambda texts: [encode_block(texts, broadcast.value)],
        "token_ids array<int>",
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, replacing any existing one.

    Null lists decode to an empty string, and null or unknown ids are skipped. Invalid UTF-8 becomes
    U+FFFD. Lists are never truncated, duplicate rows and other columns pass through, and empty
    input returns no rows.
    """
    broadcast = PortableBroadcast(encoded_df.sparkSession, vocabulary.spellings)
    return add_columns_by_block(
        encoded_df,
        "token_ids",
        lambda id_lists: [_decode_block(id_lists, broadcast.value)],
        "decoded string",
    )


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Run ``encode`` and then ``decode`` in one Python worker instead of two.

    If ``packed``, ``token_ids`` is a single binary value of little-endian unsigned 32-bit integers,
    the format used by training shards.
    """
    broadcast = PortableBroadcast(documents.sparkSession, vocabulary)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        id_lists = encode_block(texts, broadcast.value)
        return [
            _pack_token_ids(id_lists) if packed else id_lists,
            _decode_block(id_lists, broadcast.value.spellings),
        ]

    added_schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded string"
    return add_columns_by_block(documents, "text", encode_and_decode, added_schema)


def encode_block(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode a block of texts as token id lists, merging each distinct piece only once."""
    pieces, text_bounds = split_pieces(texts, vocabulary.added)
    distinct_pieces = pieces.dictionary
    piece_indices = pieces.indices.to_numpy()
    bounds = offsets(pc.binary_length(distinct_pieces).to_numpy())
    symbols = vocabulary.byte_ids[
        np.frombuffer(distinct_pieces.buffers()[2], np.uint8, bounds[-1])
    ]
    for token, token_id in vocabulary.added.items():
        if (piece_index := distinct_pieces.index(token).as_py()) >= 0:
            symbols[bounds[piece_index] : bounds[piece_index + 1]] = _SENTINEL
            symbols[bounds[piece_index]] = token_id

    merged = _PairIndex(symbols, bounds, vocabulary.merges).merge_all()
    piece_bounds = offsets(merged != _SENTINEL)[bounds]
    lengths = np.diff(piece_bounds)[piece_indices]
    tokens = merged[merged != _SENTINEL].astype(np.int32)[
        concat_ranges(piece_bounds[piece_indices], lengths)
    ]
    return pa.ListArray.from_arrays(
        pa.array(offsets(lengths)[text_bounds], pa.int32()), tokens
    )


class _PairIndex:
    """A doubly linked list of symbols per piece, with pair positions indexed by merge rank.

    Position -1 is a sentinel node with no symbol, so the ends of a list need no special case.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, merges: np.ndarray):
        self._symbols = np.append(symbols, _SENTINEL)
        self._merges = merges
        positions = np.arange(len(self._symbols))
        self._before = positions - 1
        self._after = positions + 1
        self._before[bounds] = self._after[bounds - 1] = _SENTINEL
        pair_codes = np.append(
            merges[:, 0] << 32 | merges[:, 1], np.iinfo(np.int64).max
        )
        self._ranks = np.argsort(pair_codes)
        self._codes = pair_codes[self._ranks]
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._file(positions[:-1])

    def merge_all(self) -> np.ndarray:
        """Apply all merges. Each token ends up at its first position; the rest hold sentinels."""
        while self._active:
            rank = heapq.heappop(self._active)
            self._merge(np.concatenate(self._positions.pop(rank)), *self._merges[rank])
        return self._symbols[:-1]

    def _merge(
        self, positions: np.ndarray, left: int, right: int, merged_id: int
    ) -> None:
        symbols = self._symbols
        prev_pos = self._before
        next_pos = self._after
        positions = positions[
            (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            # Pairs overlap in a run of equal symbols, so merge every other one, left to right.
            positions.sort()
            indices = np.arange(len(positions))
            run_start = np.maximum.accumulate(
                np.where(prev_pos[positions] == np.roll(positions, 1), 0, indices)
            )
            positions = positions[(indices - run_start) % 2 == 0]
        right_positions = next_pos[positions]
        symbols[positions], symbols[right_positions] = merged_id, _SENTINEL
        next_pos[positions] = successors = next_pos[right_positions]
        prev_pos[successors] = positions
        self._file(np.concatenate([prev_pos[positions], positions]))

    def _file(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs starting at ``positions`` by rank, deduplicating the input."""
        pair_codes = (
            self._symbols[positions] << 32 | self._symbols[self._after[positions]]
        )
        code_indices = self._codes.searchsorted(pair_codes)
        is_mergeable = self._codes[code_indices] == pair_codes
        entries = (
            self._ranks[code_indices[is_mergeable]] << 32 | positions[is_mergeable]
        )
        entries.sort()
        ranks, positions = np.divmod(entries[run_start_mask(entries)], 2**32)
        run_starts = run_start_mask(ranks).nonzero()[0].tolist()
        for rank, start, end in zip(
            ranks[run_starts].tolist(), run_starts, [*run_starts[1:], None]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])


def _decode_block(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(_SENTINEL).to_numpy()
    in_vocab = (ids >= 0) & (ids < len(token_bytes))
    bounds = offsets(in_vocab)[
        offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    parts = pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), token_bytes.take(ids[in_vocab])
    )
    texts = pc.binary_join(parts, b"").to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _pack_token_ids(id_lists: pa.Array) -> pa.Array:
    return pa.array(
        [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists], pa.binary()
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [c if c.isprintable() and c != " " else next(substitutes) for c in chars]


def _require_byte_level(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
