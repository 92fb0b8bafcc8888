"""SentencePiece BPE encoding and decoding, vectorized over all the words of a batch.

Distinct words are stored in one flat array of symbols. Each round finds every word's best-ranked
pair with a segmented minimum, then merges its leftmost occurrence in all words at once. Finished
words are dropped from the working set until no mergeable pair remains. No shuffle is required.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from courtledger.llm.arrays import (
    as_lists,
    counts_to_offsets,
    pack,
    counts_to_row_indices,
    run_lengths,
    split_batches,
    unpack,
)
from courtledger.llm.frames import select_id_and_text
from courtledger.llm.vocabulary import SPACE_MARKER, Vocabulary, pack_pair_keys

_ID_DTYPE = np.dtype("<i4")
_MAX_VECTORIZED_LENGTH = 256
_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _merge_in_rounds(
    symbols: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
    vocabulary: Vocabulary,
) -> None:
    """Merge the segments at ``positions`` in place, setting each merge's right symbol to -1."""
    while len(lengths):
        active = symbols[positions]
        offsets = counts_to_offsets(lengths)
        pairs = vocabulary.pairs.get_indexer(
            pack_pair_keys(active, np.roll(active, -1))
        )
        pairs[offsets[1:] - 1] = -1
        priorities = pack_pair_keys(vocabulary.ranks[pairs], np.arange(len(active)))
        best = np.minimum.reduceat(priorities, offsets[:-1]) & 0xFFFFFFFF
        can_merge = pairs[best] >= 0
        best = best[can_merge]
        symbols[positions[best]] = vocabulary.merged[pairs[best]]
        symbols[positions[best + 1]] = -1

        remaining = np.repeat(can_merge, lengths)
        remaining[best + 1] = False
        positions = positions[remaining]
        lengths = lengths[can_merge] - 1


def _merge_by_queue(symbols: list[int], vocabulary: Vocabulary) -> list[int]:
    """Merge one long segment with a priority queue, avoiding the quadratic cost of rounds."""
    end = len(symbols)
    next_index = list(range(1, end + 1))
    prev_index = list(range(-1, end))
    queue = []

    @cache
    def lookup_merge(left: int, right: int) -> tuple[int, int]:
        key = pack_pair_keys(left, right)
        pair = vocabulary.pairs.get_loc(key) if key in vocabulary.pairs else -1
        return vocabulary.ranks.item(pair), vocabulary.merged.item(pair)

    def enqueue_pair(left: int) -> None:
        if left >= 0 and next_index[left] < end:
            rank, merged = lookup_merge(symbols[left], symbols[next_index[left]])
            if merged >= 0:
                heapq.heappush(queue, rank * end + left)

    for position in range(end):
        enqueue_pair(position)
    while queue:
        queued_rank, left = divmod(heapq.heappop(queue), end)
        right = next_index[left]
        rank, merged = (
            lookup_merge(symbols[left], symbols[right]) if right < end else (-1, -1)
        )
        # An entry is stale if either of its symbols has been merged since it was queued.
        if rank == queued_rank:
            symbols[left], symbols[right] = merged, -1
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            enqueue_pair(prev_index[left])
            enqueue_pair(left)
    return symbols


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    data, _ = unpack(words)
    code_points = np.frombuffer(
        data.tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    symbols = vocabulary.character_ids[vocabulary.characters.get_indexer(code_points)]
    is_unknown = symbols < 0
    word_starts = counts_to_offsets(pc.utf8_length(words).to_numpy())[:-1]

    # Characters that are never adjacent in a piece cannot merge, so split between them.
    # This keeps segments short for scripts written without spaces.
    starts = (
        vocabulary.neighbours.get_indexer(
            pack_pair_keys(np.roll(code_points, 1), code_points)
        )
        < 0
    )
    starts[word_starts] = True
    lengths = run_lengths(starts)
    is_short = lengths <= _MAX_VECTORIZED_LENGTH
    _merge_in_rounds(
        symbols,
        np.flatnonzero(np.repeat(is_short, lengths)),
        lengths[is_short],
        vocabulary,
    )
    for start, length in zip(np.flatnonzero(starts)[~is_short], lengths[~is_short]):
        segment = slice(start, start + length)
        symbols[segment] = _merge_by_queue(symbols[segment].tolist(), vocabulary)

    # Store each piece's id at its first byte, and use byte fallback for unknown characters.
    is_lead_byte = data & 0xC0 != 0x80
    char_indices = np.cumsum(is_lead_byte) - 1
    ids = np.where(is_lead_byte, symbols[char_indices], -1)
    ids = np.where(is_unknown[char_indices], vocabulary.byte_ids[data], ids).astype(
        _ID_DTYPE
    )
    counts = np.add.reduceat(ids >= 0, np.flatnonzero(is_lead_byte)[word_starts])
    return as_lists(ids[ids >= 0], counts)


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat token ids, with BOS and EOS around each text, and the count per text."""
    texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
    prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
    data, sizes = unpack(pc.binary_join_element_wise(prefixes, texts, ""))
    offsets = counts_to_offsets(sizes)
    is_space = data == ord(" ")
    starts = is_space & ~np.roll(is_space, 1)
    starts[offsets[:-1][sizes > 0]] = True

    words = pack(data, run_lengths(starts)).view(pa.string()).dictionary_encode()
    encoded = _encode_words(words.dictionary, vocabulary).take(words.indices)
    bounds = encoded.offsets.to_numpy()[
        np.searchsorted(np.flatnonzero(starts), offsets)
    ]
    special_ids = np.tile([vocabulary.begin_id, vocabulary.end_id], len(texts))
    ids = np.insert(
        encoded.flatten().to_numpy(), np.repeat(bounds, 2)[1:-1], special_ids
    )
    return ids, np.diff(bounds).astype(np.int64) + 2


def decode_ids(ids: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each row's token ids to text, stripping the prefix space added during encoding."""
    ids = np.where((ids >= 0) & (ids < vocabulary.size), ids, vocabulary.unknown_id)
    nonempty = np.flatnonzero(pc.binary_length(vocabulary.surfaces).to_numpy()[ids])
    row_starts = np.unique(np.searchsorted(nonempty, counts_to_offsets(counts)))
    ids[nonempty[row_starts[row_starts < len(nonempty)]]] += vocabulary.size
    data, widths = unpack(vocabulary.surfaces.take(ids))
    raw = pack(
        data,
        np.bincount(counts_to_row_indices(counts), widths, len(counts)).astype(
            np.int64
        ),
    )
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in raw.to_pylist())
        return pa.array([text.translate(_INVALID_BYTES) for text in escaped])


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each full text into ``doc_id``, ``n_tokens`` and ``ids``, including BOS and EOS.

    The ids are an array, or with ``packed`` a byte string of little-endian 32-bit integers. There
    is one output row per input row, regardless of its id, so empty input gives empty output. Other
    columns are ignored, and null text is treated as empty. ``round_trip`` adds the same ``text``
    column as ``decode``, without a second Python worker per task.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            ids, counts = encode_texts(batch["text"], vocabulary)
            columns = {"doc_id": batch["doc_id"], "n_tokens": counts}
            columns["ids"] = (pack if packed else as_lists)(ids, counts)
            if round_trip:
                columns["text"] = decode_ids(ids, counts, vocabulary)
            yield pa.record_batch(columns)

    texts = select_id_and_text(docs).selectExpr(
        "doc_id", "make_valid_utf8(text) AS text"
    )
    schema = (
        f"doc_id bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    )
    return texts.mapInArrow(
        encode_batches, f"{schema}, text string" if round_trip else schema
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids``, packed or not, into a ``text`` column, replacing any existing one.

    A null ``ids`` value decodes to empty text, and control tokens are skipped. A null or
    out-of-range id decodes as the unknown piece. Each invalid UTF-8 byte becomes U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            if pa.types.is_list(batch["ids"].type):
                ids = batch["ids"].flatten().fill_null(-1).to_numpy()
                counts = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            else:
                ids, counts = unpack(batch["ids"].fill_null(b""), _ID_DTYPE)
            yield batch.append_column("text", decode_ids(ids, counts, vocabulary))

    df = encoded.drop("text")
    return df.mapInArrow(
        decode_batches, df.selectExpr("*", "CAST(NULL AS STRING) AS text").schema
    )
