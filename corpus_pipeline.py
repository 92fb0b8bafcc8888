"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output, and the data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.columns import identifier
from courtledger.llm.decontamination import drop_contaminated
from courtledger.llm.frames import settle
from courtledger.llm.jaccard_join import drop_near_duplicates
from courtledger.llm.language_id import (
    filter_by_language_score,
    fit_language_identifier,
)
from courtledger.llm.line_dedup import LineIndex
from courtledger.llm.pieces import encode
from courtledger.llm.queries import load_default_vocabulary, read_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose full text is identified as one of the corpus languages.

    Drops null texts, texts without letters, gibberish, encoded data, scripts unseen in training,
    and ties between languages. Duplicate rows are kept or dropped together. A null ``lang`` only
    excludes a row from training. Other columns pass through, and empty input gives empty output.
    """
    return filter_by_language_score(docs, fit_language_identifier(docs))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines that occur in five or more documents, and update ``n_chars``.

    Each such line is kept in one document. No rows are dropped, even duplicates or rows whose text
    becomes empty. Null texts stay null, and long texts are not truncated. Other columns pass
    through, and empty input gives empty output.
    """
    cleaned_df = LineIndex.empty(spark).insert(docs).clean(docs, report=False)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *map(identifier, docs.columns)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster.

    Identical rows are deduplicated. Null and empty texts never match other documents, and rows with
    a null id are kept. Long texts are compared in full. Other columns pass through, and empty input
    gives empty output.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Each row is checked independently on its full text, so duplicate rows are kept or dropped
    together. Null texts are kept. Other columns pass through, and empty input gives empty output.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    Includes checksums of the ids and the decoded text so consumers can verify their copy. Null
    texts are treated as empty, and long texts are not truncated. Duplicate rows and rows with a
    null id are kept. Other columns are dropped, and empty input gives empty output.
    """
    tokenized_df = encode(docs, load_default_vocabulary(), packed=True, round_trip=True)
    checksums = {
        "ids_sha256": F.sha2("ids", 256),
        "decoded_sha256": F.sha2("text", 256),
    }
    return tokenized_df.withColumns(checksums).drop("text")


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
