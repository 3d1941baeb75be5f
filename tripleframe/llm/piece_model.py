"""Parse a SentencePiece BPE model file into the lookup tables used by the encoder."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from io import BytesIO
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

# Protobuf field numbers and enum values used in the model file.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_TRIMS_SPACES = 4
_ESCAPES_SPACES = 5
_BPE_MODEL_TYPE = 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

SPACE_MARK = "▁"
NO_MERGE = np.iinfo(np.int32).max


class VectorizedIntMap:
    """An integer-to-integer map that supports vectorised lookup of an array of keys."""

    def __init__(self, entries: dict[int, int], default: int):
        keys = sorted(entries)
        self._keys = np.array([*keys, np.iinfo(np.int64).max])
        self._values = np.array([*map(entries.get, keys), default], np.int32)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = self._keys.searchsorted(keys)
        return self._values[np.where(self._keys[indices] == keys, indices, -1)]


def pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True)
class PieceModel:
    """A model's vocabulary, indexed by piece id, and its merge tables.

    spellings: the bytes each piece decodes to, with U+2581 replaced by a space.
    ranks: each piece's dense rank by descending score. Index -1 holds ``NO_MERGE``.
    characters: maps a code point to its piece id, or -1.
    merges: maps the ``pair_key`` of two pieces to the merged piece id, or -1.
    neighbours: maps the ``pair_key`` of two characters to 1 if they are adjacent in any piece.
    """

    spellings: pa.Array
    kinds: np.ndarray
    ranks: np.ndarray
    byte_ids: np.ndarray
    characters: VectorizedIntMap
    merges: VectorizedIntMap
    neighbours: VectorizedIntMap
    adds_space: bool

    @staticmethod
    def load(path: str) -> "PieceModel":
        """Load a BPE model with byte fallback and no normalisation; raise ValueError otherwise."""
        model = _Message(Path(path).read_bytes())
        trainer = model.part(_TRAINER)
        normalizer = model.part(_NORMALIZER)
        entries = [_Message(entry) for entry in model.all(_PIECES)]
        texts = [
            entry.get(_TEXT, b"").decode().replace(SPACE_MARK, " ") for entry in entries
        ]
        kinds = [entry.get(_KIND, NORMAL) for entry in entries]
        vocab = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if kinds[piece_id] == NORMAL
        }
        if reason := _unsupported_reason(model, kinds, vocab):
            raise ValueError(f"{path} is not a plain SentencePiece BPE model: {reason}")

        def piece_to_bytes(text: str, kind: int) -> bytes:
            if kind == UNKNOWN:
                return trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
            if kind == BYTE:
                return bytes([int(text.strip("<>"), 16)])
            return text.encode() if kind == NORMAL else b""

        scores = np.array(
            [struct.unpack("<f", e.get(_SCORE, bytes(4)))[0] for e in entries]
        )
        splits = ((text[:i], text[i:]) for text in vocab for i in range(1, len(text)))
        merges = {
            vocab[a] << 32 | vocab[b]: vocab[a + b]
            for a, b in splits
            if a in vocab and b in vocab
        }
        neighbours = {
            vocab[a] << 32 | vocab[b]: 1 for text in vocab for a, b in pairwise(text)
        }
        return PieceModel(
            spellings=pa.array(list(map(piece_to_bytes, texts, kinds))),
            kinds=np.array(kinds, np.int8),
            ranks=np.append(
                np.unique(-scores, return_inverse=True)[1], NO_MERGE
            ).astype(np.int32),
            byte_ids=np.array(
                [texts.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
            ),
            characters=VectorizedIntMap(
                {ord(text): vocab[text] for text in vocab if len(text) == 1}, -1
            ),
            merges=VectorizedIntMap(merges, -1),
            neighbours=VectorizedIntMap(neighbours, 0),
            adds_space=bool(normalizer.get(_ADDS_SPACE, True)),
        )


class _Message:
    """A parsed protobuf message, with integer or bytes values keyed by field number."""

    _FIXED_SIZES = {1: 8, 5: 4}

    def __init__(self, data: bytes):
        self._fields = defaultdict(list)
        stream = BytesIO(data)
        while stream.tell() < len(data):
            field_number, wire_type = divmod(_read_varint(stream), 8)
            value = self._FIXED_SIZES.get(wire_type) or _read_varint(stream)
            self._fields[field_number].append(
                stream.read(value) if wire_type else value
            )

    def all(self, field_number: int) -> list:
        return self._fields[field_number]

    def get(self, field_number: int, default):
        return [default, *self.all(field_number)][-1]

    def part(self, field_number: int) -> "_Message":
        return _Message(b"".join(self.all(field_number)))


def _read_varint(stream: BytesIO) -> int:
    if not (byte := stream.read(1)):
        raise ValueError("The model file is cut short")
    return byte[0] if byte[0] < 0x80 else byte[0] - 0x80 | _read_varint(stream) << 7


def _unsupported_reason(
    model: _Message, kinds: list[int], vocab: dict[str, int]
) -> str | None:
    trainer = model.part(_TRAINER)
    normalizer = model.part(_NORMALIZER)
    violations = {
        "it is of another type": trainer.get(_MODEL_TYPE, None) != _BPE_MODEL_TYPE,
        "it has no byte fallback": not trainer.get(_BYTE_FALLBACK, False),
        "it rewrites its input or output": (
            normalizer.get(_CHARACTER_MAP, b"")
            or model.part(_DENORMALIZER).get(_CHARACTER_MAP, b"")
            or normalizer.get(_TRIMS_SPACES, True)
            or not normalizer.get(_ESCAPES_SPACES, True)
        ),
        "it has user-defined or unused pieces": set(kinds)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "it has pieces that span words": (
            trainer.get(_SPACE_AS_SUFFIX, False)
            or any(" " in text.lstrip(" ") for text in vocab)
        ),
        "it lacks a character of its pieces": {" ", *"".join(vocab)} - vocab.keys(),
    }
    return next(
        (reason for reason, is_violated in violations.items() if is_violated), None
    )
