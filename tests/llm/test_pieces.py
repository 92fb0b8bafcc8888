from __future__ import annotations

import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from courtledger.llm.arrays import as_lists
from courtledger.llm.pieces import decode, decode_ids, encode, encode_texts
from courtledger.llm.queries import load_default_vocabulary
from courtledger.llm.vocabulary import read_vocabulary
from tests.llm.corpus import documents, sort_rows, edge_case_documents
from tests.support import explain_plan, values


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return SentencePieceProcessor(model_file=path, add_bos=True, add_eos=True)


def assert_matches_library(texts, vocabulary, library) -> None:
    ids, counts = encode_texts(pa.array(texts), vocabulary)
    expected = library.encode(texts, num_threads=1)
    assert as_lists(ids, counts).to_pylist() == expected
    assert decode_ids(ids, counts, vocabulary).to_pylist() == library.decode(expected)


EDGE_CASE_FRAGMENTS = strategies.sampled_from(
    [*" ▁\n\t\0aaeé=-*1日😀�", "  ", "<s>", "<0x41>", "the", "ing"]
)
TEXTS = strategies.text() | strategies.lists(EDGE_CASE_FRAGMENTS).map("".join)


@given(strategies.lists(TEXTS, min_size=1, max_size=5))
@settings(max_examples=300, deadline=None, database=None)
def test_encoding_arbitrary_text_matches_sentencepiece(vocabulary, library, texts):
    assert_matches_library(texts, vocabulary, library)


def test_all_pieces_and_long_words_match_sentencepiece(vocabulary, library):
    rng = Random(7)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(vocabulary.size)]
    concatenated = ["".join(rng.choices(pieces, k=4)) for _ in range(5000)]
    runs = [
        unit * size
        for unit in (" ", "a", "=", "ab", "日本")
        for size in (17, 255, 257, 30_001)
    ]
    assert_matches_library(
        [*pieces, *concatenated, *runs, "".join(rng.choices("acgt", k=50_000))],
        vocabulary,
        library,
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(vocabulary, library):
    rng = Random(8)
    space_id = library.piece_to_id("▁")

    def random_id() -> int:
        return rng.choice(
            [0, space_id, rng.randrange(3, 259), rng.randrange(259, 32_000)]
        )

    rows = [
        [1] * rng.randrange(3) + [random_id() for _ in range(n % 7)] + [2]
        for n in range(2000)
    ]
    decoded = decode_ids(
        np.concatenate(rows), np.array(list(map(len, rows))), vocabulary
    )
    assert decoded.to_pylist() == library.decode(rows)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_cases_round_trip_without_shuffle(spark, vocabulary, library, packed):
    rows = edge_case_documents(long_words=200_000)
    decoded_df = decode(encode(documents(spark, rows), vocabulary, packed), vocabulary)
    assert "Exchange" not in explain_plan(decoded_df)
    assert values(decoded_df, "doc_id", "n_tokens", "text") == sort_rows(
        (doc_id, len(library.encode(text or "")), text or "") for doc_id, text in rows
    )
    assert (
        decode(encode(documents(spark, []), vocabulary, packed), vocabulary).collect()
        == []
    )


def test_decode_handles_missing_and_out_of_range_ids(spark, vocabulary):
    df = spark.sql(
        "FROM VALUES (NULL, 1), (array(), 2), (array(NULL, 99999), 3) AS t(ids, text)"
    )
    assert values(decode(df, vocabulary), "text") == [("",), ("",), (" ⁇  ⁇ ",)]


def test_rejects_unsupported_models(tmp_path):
    (tmp_path / "empty.model").touch()
    with pytest.raises(ValueError, match="not a plain"):
        read_vocabulary(f"{tmp_path}/empty.model")
