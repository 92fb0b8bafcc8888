"""Test the pipeline on a synthetic corpus with duplicates, benchmark leakage and edge cases."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtledger.llm.pieces import decode
from courtledger.llm.queries import load_default_vocabulary
from tests.llm.corpus import documents, random_text
from tests.support import values


def write_tables(spark, output_dir, doc_rows, benchmark_rows) -> str:
    extra_columns = {
        "lang": F.when(F.col("doc_id") != 4, "en"),
        "n_chars": F.length("text").cast("long"),
    }
    documents(spark, doc_rows).withColumns(extra_columns).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    benchmark_df = documents(spark, benchmark_rows).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def texts():
    rng = Random(12)
    return [random_text(rng, 80) for _ in range(11)] + [random_text(rng, 200_000)]


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory):
    footer = "All rights reserved by the made-up owner of this page."
    leaked_text = texts[10][:200]
    rows = [(n, f"{texts[n]}\n{footer}") for n in range(5)]
    rows += [
        (10, texts[5]),
        (10, texts[5]),
        (11, texts[5].upper()),
        (12, f"{texts[5]} and more"),
    ]
    rows += [
        (20, f"{texts[6]} {leaked_text}"),
        (30, None),
        (31, ""),
        (32, "1 + 1"),
        (None, texts[7]),
    ]
    rows += [(40, texts[11])]
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, [(1, leaked_text), (None, None)]
    )


def test_each_stage_transforms_documents_and_preserves_schema(
    spark, data_dir, texts, tmp_path
):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    schema, row_counts = docs.schema, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.schema == schema
        row_counts.append(docs.count())
    assert row_counts == [12, 12, 9, 8]
    assert docs.filter("n_chars != length(text) OR score != 'extra'").count() == 0

    text_by_id = dict(values(docs, "doc_id", "text"))
    assert list(text_by_id) == [None, 0, 1, 2, 3, 4, 10, 40]
    assert text_by_id[0] == texts[0] and text_by_id[4].endswith("this page.")
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert (
        dict(values(decode(encoded_df, load_default_vocabulary()), "doc_id", "text"))
        == text_by_id
    )


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )
