"""Queries that run the text operators on full tables in a data directory and return summaries.

The directory holds ``documents``, ``labels`` and ``benchmark`` as Parquet. Texts and id lists are
reported as SHA-256 digests so that runs can be compared. Models are trained on all but one fold of
the documents, and ``held_out`` flags that fold.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.llm.decontamination import measure_contamination
from courtledger.llm.jaccard_join import find_similar_groups
from courtledger.llm.language_id import identify_languages, fit_language_identifier
from courtledger.llm.line_dedup import dedup_lines
from courtledger.llm.lm_scoring import LanguageModel
from courtledger.llm.minhash import MinHashConfig, find_minhash_groups
from courtledger.llm.pieces import encode
from courtledger.llm.quality import (
    classify_quality,
    fit_quality_model,
    sample_trusted_documents,
)
from courtledger.llm.substring_dedup import remove_duplicate_substrings
from courtledger.llm.vocabulary import Vocabulary, read_vocabulary


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 32,000-piece BPE vocabulary from ``tokenizer_dir``, defaulting to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "Set TOKENIZER_DIR to the folder that holds piece_bpe_32k.model"
        )
    return read_vocabulary(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))


def _is_held_out(num_folds: int, fold: int) -> Column:
    return F.expr(f"crc32(CAST(doc_id AS STRING)) % {num_folds} <=> {fold}")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents and report per-document counts."""
    return dedup_lines(read_table(spark, data_dir).select("doc_id", "text")).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on six of seven folds."""
    docs = read_table(spark, data_dir)
    held_out = _is_held_out(7, 2)
    scores = LanguageModel.train(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir)
    return encode(
        docs, load_default_vocabulary(), packed=True, round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = read_table(spark, data_dir)
    held_out = _is_held_out(4, 2)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at a Jaccard threshold of 0.75 on five-word shingles."""
    return find_similar_groups(read_table(spark, data_dir))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with ten-word benchmark windows, and the matched items."""
    overlaps = measure_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlaps.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(items) AS BIGINT) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on two of three folds and their positive labels."""
    docs = read_table(spark, data_dir)
    held_out = _is_held_out(3, 1)
    train_df = docs.filter(~held_out).select("doc_id", "text")
    positive_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    scores = classify_quality(
        docs,
        fit_quality_model(
            sample_trusted_documents(train_df, positive_labels), train_df
        ),
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping first occurrences, and report per-document counts."""
    return remove_duplicate_substrings(read_table(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates with MinHash at a Jaccard threshold of 0.8 on two-word shingles."""
    return find_minhash_groups(
        read_table(spark, data_dir), MinHashConfig(shingle_words=2, threshold=0.8)
    )
