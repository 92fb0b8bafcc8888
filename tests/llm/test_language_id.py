from __future__ import annotations

import re
from base64 import b64encode
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest

from courtledger.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    fit_language_identifier,
)
from tests.llm.corpus import documents, edge_case_documents
from tests.llm.plain_ppm import ReferencePPM
from tests.support import frame, sample_dir, values

TRAINING = {
    "de": ["Der Hund läuft über die Straße.", "Die Katze schläft, und der Hund auch!"],
    "en": [
        "The dog runs across the street.",
        "The cat sleeps, and so does the dog (2 hours).",
    ],
}


def make_labelled_df(spark, pairs):
    return frame(
        spark,
        "lang string, text string",
        [{"lang": lang, "text": text} for lang, text in pairs],
    )


@pytest.fixture(scope="module")
def identifier(spark):
    pairs = [(lang, text) for lang, texts in TRAINING.items() for text in texts]
    invalid_pairs = [(None, "sans langue"), ("fr", None), ("fr", "123")]
    return fit_language_identifier(
        make_labelled_df(spark, pairs + pairs[:1] + invalid_pairs)
    )


def letters(text: str) -> str:
    return f" {' '.join(re.findall('[a-z\x80-\U0010ffff]+', text.lower()))} "


def test_log_probabilities_match_reference_ppm(identifier):
    texts = ["the STREET cat", "Über-Hund #1", "", "日本語 qqq"]
    assert identifier.languages == ("de", "en")
    for lang, actual in zip(
        identifier.languages, identifier.log_probabilities(pa.array(texts))
    ):
        model = ReferencePPM(map(letters, TRAINING[lang]), order=3)
        assert actual == pytest.approx(
            [model.log_probability(letters(text)) for text in texts]
        )


def test_every_edge_case_row_gets_a_prediction(spark, identifier):
    rows = [
        (1, "the cat runs"),
        (2, "DIE KATZE LÄUFT"),
        (3, "12 + ½ 😀"),
        *edge_case_documents(300_000),
    ]
    docs_df = documents(spark, rows)
    actual = values(
        identify_languages(docs_df, identifier), "doc_id", "lang_pred", "score"
    )
    assert len(actual) == len(rows)
    assert {(1, "en"), (2, "de")} <= {row[:2] for row in actual}
    assert [doc_id for doc_id, lang, _ in actual if lang == "und"] == [
        None,
        3,
        9001,
        9002,
        9003,
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 <= score <= 1 for _, lang, score in actual
    )
    filtered_df = filter_by_language_score(docs_df, identifier)
    assert filtered_df.columns == docs_df.columns
    non_extreme_ids_df = filtered_df.filter(
        "doc_id BETWEEN 0 AND 9999 OR doc_id IS NULL"
    )
    assert values(non_extreme_ids_df, "doc_id") == [(1,), (2,)]


def test_filter_drops_noise_and_unseen_scripts_and_keeps_clean_documents(spark):
    rng, noise = Random(6), []
    # Synthetic noise: random letters, Base64-encoded bytes and random Hangul syllables.
    for size in range(20, 420, 4):
        noise.append("".join(rng.choices(f"{ascii_lowercase}    ", k=size)))
        noise.append(b64encode(rng.randbytes(size)).decode())
        noise.append("".join(chr(0xAC00 + rng.randrange(11_172)) for _ in range(size)))
    sample_df = spark.read.parquet(f"{sample_dir('sf0.01')}/documents.parquet")
    mislabelled_df = make_labelled_df(
        spark, [("en", text) for text in noise[:15] if text.isascii()]
    )
    train_df = sample_df.filter("doc_id % 2 = 0").select("lang", "text")
    model = fit_language_identifier(train_df.union(mislabelled_df))
    assert (
        filter_by_language_score(documents(spark, enumerate(noise[15:])), model).count()
        == 0
    )
    holdout_df = sample_df.filter("doc_id % 2 = 1")
    assert (
        filter_by_language_score(holdout_df, model).count()
        >= 0.995 * holdout_df.count()
    )


def test_tie_is_broken_alphabetically_and_filtered_out(spark):
    tied_model = fit_language_identifier(
        make_labelled_df(spark, [("b", "same text"), ("a", "same text")])
    )
    docs_df = documents(spark, [(1, "some text")])
    assert values(identify_languages(docs_df, tied_model), "lang_pred", "score") == [
        ("a", 0.5)
    ]
    assert filter_by_language_score(docs_df, tied_model).count() == 0


def test_sample_bytes_limits_training_data_but_keeps_rare_languages(spark):
    texts = [chr(0x4E00 + offset) * 10 for offset in range(3000)]
    pairs = [*(("zh", text) for text in texts), ("en", "rare")]
    model = fit_language_identifier(make_labelled_df(spark, pairs), sample_bytes=600)
    assert model.languages == ("en", "zh")
    assert (model.log_probabilities(pa.array(texts))[1] > -10).sum() == 10


def test_handles_empty_training_set_and_empty_input(spark, identifier):
    empty_model = fit_language_identifier(make_labelled_df(spark, []))
    docs_df = documents(spark, [(1, "a"), (2, "1")])
    assert (
        values(identify_languages(docs_df, empty_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert values(filter_by_language_score(docs_df, empty_model), "doc_id") == [(1,)]
    assert identify_languages(documents(spark, []), identifier).collect() == []
