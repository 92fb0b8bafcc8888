"""Document fingerprinting with content-defined chunking.

A rolling gear hash over the last 16 bytes determines chunk boundaries, so an insertion affects only
nearby chunks. Chunk sizes are normalised as in Xia et al., "FastCDC" (2016): the boundary condition
is stricter below the normal size and looser above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from courtledger.llm.arrays import as_lists, counts_to_offsets, apply_text_udf, unpack

_HASH_BITS = 16
_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)

# Each chunk is packed into 64 bits: its length in the masked bits and its hash in the rest.
_LENGTH_MASK = 0xFFF


@dataclass(frozen=True)
class Chunker:
    """Chunker with sizes in UTF-8 bytes. Fingerprints are comparable only if these sizes match."""

    smallest: int = 16
    normal: int = 64
    largest: int = 256

    def __post_init__(self) -> None:
        if (
            not _HASH_BITS
            <= self.smallest
            <= self.normal
            <= self.largest
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"Chunk sizes must ascend within {_HASH_BITS} and {_LENGTH_MASK}"
            )

    def _boundary_tests(self, data: np.ndarray) -> tuple[bytes, bytes]:
        """Return per-byte masks of candidate chunk ends under the strict and loose conditions."""
        hashes = _GEAR_TABLE[data]
        for shift in (1, 2, 4, 8):
            hashes[shift:] += hashes[:-shift] << shift
        threshold = (1 << _HASH_BITS) // self.normal
        return (hashes < threshold // 2).tobytes(), (hashes < threshold * 2).tobytes()

    def _cuts(
        self, strict_mask: bytes, loose_mask: bytes, start: int, end: int
    ) -> Iterator[int]:
        # The minimum size covers the hash window, so boundaries ignore earlier chunks and texts.
        yield start
        while start < end:
            normal_end = min(start + self.normal, end)
            max_end = min(start + self.largest, end)
            strict_boundary = (
                strict_mask.find(1, start + self.smallest - 1, normal_end) + 1
            )
            start = (
                strict_boundary
                or loose_mask.find(1, normal_end, max_end) + 1
                or max_end
            )
            yield start

    def chunk_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the sorted, distinct chunk hashes of each text."""
        data, sizes = unpack(texts)
        masks = self._boundary_tests(data)
        raw_bytes = data.tobytes()
        chunks, counts = [], []
        for span in pairwise(counts_to_offsets(sizes).tolist()):
            unique_chunks = {
                xxh3_64_intdigest(raw_bytes[start:end]) & ~_LENGTH_MASK | end - start
                for start, end in pairwise(self._cuts(*masks, *span))
            }
            chunks += sorted(unique_chunks)
            counts.append(len(unique_chunks))
        return as_lists(np.array(chunks, np.uint64).view(np.int64), np.array(counts))


def compute_fingerprint(text: Column | str, chunker: Chunker = Chunker()) -> Column:
    """Return an array of the full text's distinct chunk hashes, empty for null or empty text."""
    return apply_text_udf(chunker.chunk_sets, "array<bigint>", text)


def add_fingerprints(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Add or replace the ``fingerprint`` column, preserving duplicate rows.

    Long texts are not truncated. Empty input returns an empty result.
    """
    return docs.withColumn("fingerprint", compute_fingerprint("text", chunker))


def count_fingerprint_bytes(fingerprint: Column | str) -> Column:
    """Return the total length in bytes of a fingerprint's chunks."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        fingerprint, zero, lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK)
    )


def compute_containment(source: Column | str, target: Column | str) -> Column:
    """Return the fraction (0 to 1) of the ``source`` fingerprint's bytes also in ``target``.

    An empty ``source`` scores 1 if ``target`` is also empty, and 0 otherwise.
    """
    ratio = F.try_divide(
        count_fingerprint_bytes(F.array_intersect(source, target)),
        count_fingerprint_bytes(source),
    )
    return F.when(F.size(source) == 0, (F.size(target) == 0).cast("double")).otherwise(
        ratio
    )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a hex string with 16 digits per chunk."""
    hex_chunks = F.transform(fingerprint, lambda chunk: F.lpad(F.hex(chunk), 16, "0"))
    return F.lower(F.array_join(hex_chunks, ""))
