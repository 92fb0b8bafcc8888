from __future__ import annotations

from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from courtledger.llm.digests import compare_versions
from courtledger.llm.fingerprints import (
    Chunker,
    fingerprint_to_hex,
    compute_containment,
    compute_fingerprint,
    count_fingerprint_bytes,
    add_fingerprints,
)
from tests.llm.corpus import documents, sort_rows, edge_case_documents, random_text
from tests.support import frame, values


def reference_chunks(text: str | None, chunker: Chunker) -> list[bytes]:
    chunks, current, gear_hash = [], b"", 0
    for byte in (text or "").encode():
        current += bytes([byte])
        gear_hash = (2 * gear_hash + (xxh3_64_intdigest(bytes([byte])) >> 48)) % 2**16
        threshold = (
            2**16 // chunker.normal * (0.5 if len(current) <= chunker.normal else 2)
        )
        if (
            len(current) == chunker.largest
            or len(current) >= chunker.smallest
            and gear_hash < threshold
        ):
            chunks = [*chunks, current]
            current = b""
            gear_hash = 0
    return [*chunks, current] if current else chunks


def reference_fingerprint(text: str | None, chunker: Chunker) -> str:
    chunks = set(reference_chunks(text, chunker))
    return "".join(
        sorted(f"{xxh3_64_intdigest(c) >> 12:013x}{len(c):03x}" for c in chunks)
    )


@pytest.mark.parametrize("chunker", [Chunker(), Chunker(32, 32, 40)])
def test_fingerprints_match_reference_rolling_hash(spark, chunker):
    rows = edge_case_documents()
    result_df = add_fingerprints(documents(spark, rows), chunker)
    assert values(
        result_df.select("doc_id", fingerprint_to_hex("fingerprint"), "`a.b c`")
    ) == sort_rows(
        (doc_id, reference_fingerprint(text, chunker), "extra") for doc_id, text in rows
    )


def test_containment_is_weighted_asymmetric_and_shift_resistant(spark):
    rng = Random(2)
    text = random_text(rng, 2000)
    other_text = random_text(rng, 2000)
    cases = [
        (text, text, 1, 1),
        (text, "x" + text, 0.97, 1),
        (text[3001:9000], text, 0.9, 1),
        (text, text[: len(text) // 2] + other_text, 0.47, 0.5),
        (text, other_text, 0, 0),
        (None, "", 1, 1),
        ("", text, 0, 0),
        (text, None, 0, 0),
    ]
    rows = [{"no": i, "a": case[0], "b": case[1]} for i, case in enumerate(cases)]
    pairs_df = frame(spark, "no long, a string, b string", rows)
    for i, containment in values(
        pairs_df.select(
            "no",
            compute_containment(compute_fingerprint("a"), compute_fingerprint("b")),
        )
    ):
        assert cases[i][2] <= containment <= cases[i][3]


@pytest.mark.parametrize("count", [0, 1, 40])
def test_version_similarity_equals_fraction_of_bytes_in_shared_chunks(spark, count):
    def reference_containment(source: str | None, target: str | None) -> float:
        source_set, target_set = (
            set(reference_chunks(text, Chunker())) for text in (source, target)
        )
        return (
            sum(map(len, source_set & target_set)) / sum(map(len, source_set))
            if source_set
            else float(not target_set)
        )

    rng = Random(count)
    passages = [random_text(rng, 60) for _ in range(6)] + ["😀é " * 50]
    texts = [
        "".join(rng.choices(passages, k=rng.randrange(4))) or None
        for _ in range(3 * count)
    ]
    rows = list(zip(range(count), texts[::3], texts[1::3], texts[2::3]))
    columns = ("doc_id", "text", "edited", "next_text")
    schema = "doc_id long, text string, edited string, next_text string, own int, fingerprint int"
    result_df = compare_versions(
        frame(spark, schema, [dict(zip(columns, row)) for row in rows])
    )
    assert values(result_df) == [
        (
            *(doc_id, len(text or ""), sha256((edited or "").encode()).hexdigest()),
            *(
                reference_fingerprint(text, Chunker()),
                reference_fingerprint(edited, Chunker()),
            ),
            *(
                reference_containment(text, edited),
                reference_containment(text, next_text),
            ),
        )
        for doc_id, text, edited, next_text in rows
    ]


def test_chunks_cover_every_byte_of_long_text(spark):
    text = random_text(Random(3), 500_000)
    byte_counts_df = documents(spark, [(1, text), (2, "ab")]).select(
        count_fingerprint_bytes(compute_fingerprint("text"))
    )
    assert values(byte_counts_df) == [(2,), (len(text),)]


def test_normalized_chunking_keeps_most_chunks_near_target_size():
    chunks = Chunker().chunk_sets(pa.array([random_text(Random(4), 50_000)]))[0].as_py()
    assert sum(32 <= chunk & 0xFFF <= 128 for chunk in chunks) > 0.7 * len(chunks)


def test_handles_empty_input_and_rejects_invalid_chunk_size(spark):
    assert add_fingerprints(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        Chunker(smallest=4)
