"""Load a SentencePiece BPE model file into lookup tables for encoding and decoding."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from io import BytesIO
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

SPACE_MARKER = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
_UNKNOWN_SURFACE = " ⁇ "


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values keyed by field number."""
    stream = BytesIO(message)
    fields = defaultdict(list)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        size_or_value = {1: 8, 5: 4}.get(wire_type) or read_varint()
        fields[field_number].append(
            stream.read(size_or_value) if wire_type else size_or_value
        )
    return fields


def _parse_settings(message: bytes) -> dict[int, int | bytes]:
    return {
        field: values[-1] for field, values in _parse_protobuf_fields(message).items()
    }


def pack_pair_keys(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Pack two token ids or two code points into a single integer key."""
    return left << 32 | right


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a BPE model, with space markers replaced by plain spaces.

    ``ranks`` and ``merged`` are aligned with ``pairs``, and ``character_ids`` with ``characters``;
    each array ends with a sentinel for lookup misses. ``surfaces`` holds the decoded bytes of every
    token id, followed by the variants used at the start of a text.
    """

    characters: pd.Index
    character_ids: np.ndarray
    neighbours: pd.Index
    pairs: pd.Index
    ranks: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    size: int
    unknown_id: int
    begin_id: int
    end_id: int


def _decode_piece(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return {_NORMAL: text, _UNKNOWN: _UNKNOWN_SURFACE, _CONTROL: ""}[kind].encode()


def read_vocabulary(path: str) -> Vocabulary:
    """Read the vocabulary from a local SentencePiece model file.

    The model must use BPE with byte fallback, no text normalisation, a dummy space prefix and no
    user-defined pieces, as is usual for large language models. Other models raise ``ValueError``.
    """
    model = _parse_protobuf_fields(Path(path).read_bytes())
    trainer, normalizer = (
        _parse_settings(b"".join(model[field])) for field in (_TRAINER, _NORMALIZER)
    )
    pieces = list(map(_parse_settings, model[_PIECES]))
    texts = [piece[_TEXT].decode().replace(SPACE_MARKER, " ") for piece in pieces]
    kinds = [piece.get(_TYPE, _NORMAL) for piece in pieces]
    token_ids = {
        text: token_id
        for token_id, text in enumerate(texts)
        if kinds[token_id] == _NORMAL
    }
    is_supported = (
        trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE
        and trainer.get(_BYTE_FALLBACK)
        and not (trainer.get(_SPACE_AS_SUFFIX) or normalizer.get(_CHARACTER_MAP))
        and normalizer.get(_DUMMY_PREFIX, True)
        and normalizer.get(_ESCAPE_SPACES, True)
        and not normalizer.get(_REMOVE_SPACES, True)
        and set(kinds) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        and all(
            " " not in text.lstrip(" ") and token_ids.keys() >= set(text)
            for text in token_ids
        )
    )
    if not is_supported:
        raise ValueError(
            f"{path} is not a plain SentencePiece BPE model with byte fallback"
        )

    merges = {
        pack_pair_keys(token_ids[text[:split]], token_ids[text[split:]]): token_id
        for text, token_id in token_ids.items()
        for split in range(1, len(text))
        if text[:split] in token_ids and text[split:] in token_ids
    }
    scores = np.array(
        [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
    )
    ranks = np.unique(-scores, return_inverse=True)[1]
    char_to_id = {
        ord(text): token_id for text, token_id in token_ids.items() if len(text) == 1
    }
    bigrams = {
        pack_pair_keys(ord(a), ord(b)) for text in token_ids for a, b in pairwise(text)
    }
    surfaces = list(map(_decode_piece, texts, kinds))
    start_surfaces = map(
        _decode_piece, (text.removeprefix(" ") for text in texts), kinds
    )
    byte_tokens = sorted(
        (surfaces[i], i) for i, kind in enumerate(kinds) if kind == _BYTE
    )
    return Vocabulary(
        characters=pd.Index(list(char_to_id)),
        character_ids=np.array([*char_to_id.values(), -1]),
        neighbours=pd.Index(sorted(bigrams)),
        pairs=pd.Index(list(merges)),
        ranks=np.append(ranks[list(merges.values())], len(pieces)),
        merged=np.array([*merges.values(), -1]),
        byte_ids=np.array([token_id for _, token_id in byte_tokens]),
        surfaces=pa.array([*surfaces, *start_surfaces]),
        size=len(pieces),
        unknown_id=kinds.index(_UNKNOWN),
        begin_id=trainer.get(_BEGIN_ID, 1),
        end_id=trainer.get(_END_ID, 2),
    )
