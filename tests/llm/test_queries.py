"""Test the queries on a sample corpus against reference SQL or held-out rows."""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from courtledger.llm import queries, statements
from tests.support import assert_same_rows, run_sql, sample_dir, values


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.deduplicated_lines, statements.DEDUPLICATED_LINES),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_overlaps, statements.BENCHMARK_OVERLAPS),
        (queries.deduplicated_passages, statements.DEDUPLICATED_PASSAGES),
        (queries.minhash_duplicates, statements.MINHASH_DUPLICATES),
    ],
    ids=["lines", "groups", "overlaps", "passages", "minhash"],
)
def test_query_matches_reference_sql(spark, query, statement):
    data_dir = sample_dir("sf0.01")
    assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))


def test_token_id_and_decoded_text_digests_match_sentencepiece(spark):
    data_dir = sample_dir("sf0.01")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = SentencePieceProcessor(model_file=path, add_bos=True, add_eos=True)
    expected = []
    for doc_id, text in values(queries.read_table(spark, data_dir), "doc_id", "text"):
        ids = tokenizer.encode(text)
        payloads = (np.array(ids, "<u4").tobytes(), tokenizer.decode(ids).encode())
        expected.append(
            (doc_id, len(ids), *(sha256(data).hexdigest() for data in payloads))
        )
    assert values(queries.piece_round_trips(spark, data_dir)) == expected


def test_only_held_out_documents_have_unknown_words(spark):
    scores = queries.language_model_scores(spark, sample_dir("sf0.01")).toPandas()
    train = scores[~scores.held_out]
    held_out = scores[scores.held_out]
    assert set(scores.train_tokens) == {train.n_tokens.sum(), train.n_known.sum()}
    assert 0.7 < held_out.n_known.sum() / held_out.n_tokens.sum() < 1
    assert train.bits_per_byte.median() < held_out.bits_per_byte.median() < 3


def test_language_prediction_accuracy_on_held_out_documents(spark):
    data_dir = sample_dir("sf0.01")
    predictions_df = queries.predicted_languages(spark, data_dir).where("held_out")
    labelled_df = predictions_df.join(queries.read_table(spark, data_dir), "doc_id")
    pairs = values(labelled_df, "lang", "lang_pred")
    assert len(pairs) > 200 and np.mean([a == b for a, b in pairs]) > 0.97


def test_quality_prediction_accuracy_on_held_out_documents(spark):
    data_dir = sample_dir("sf0.01")
    scored_df = queries.quality_scores(spark, data_dir).where("held_out")
    labelled_df = scored_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(values(labelled_df.groupBy("quality").avg("predicted")))
    assert positive_rates[0] < 0.15 and positive_rates[1] > 0.95
