"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest

from courtledger.llm.decontamination import measure_contamination, drop_contaminated
from courtledger.llm.phrase_index import BROADCAST_BYTES_CONF, PhraseIndex
from courtledger.operators.skew import ROWS_PER_TASK_CONF
from courtledger.session import settings
from tests.llm.corpus import (
    ascii_lower,
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
)
from tests.support import max_partition_rows, metered, values

COLUMNS = ("doc_id", "n_words", "hit_words", "items")


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_overlaps(rows, items, ngram_size: int) -> list[tuple]:
    ngrams = [
        (item_id, extract_terms(text)[start : start + ngram_size])
        for item_id, text in items
        for start in range(
            max(len(extract_terms(text)) - ngram_size + 1, 1)
            if extract_terms(text)
            else 0
        )
    ]
    overlaps = []
    for doc_id, text in rows:
        words = extract_terms(text)
        hit_positions = set()
        hit_items = set()
        for item_id, ngram in ngrams:
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    hit_items.add(item_id)
        overlaps.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(map(str, hit_items - {None})),
            )
        )
    return sort_rows(overlaps)


@pytest.mark.parametrize(("size", "broadcast_bytes"), [(10, 10**7), (4, 0)])
def test_overlaps_match_reference_scan(spark, size, broadcast_bytes):
    rng = Random(size)
    edge_cases = edge_case_documents(300)
    items = [
        (n, random_text(rng, rng.randint(3, 16), vocabulary=6)) for n in range(1, 13)
    ]
    items += [
        items[0],
        (20, items[1][1]),
        (21, None),
        (22, "?!"),
        (23, "Lowest"),
        (24, "ÉA B"),
    ]
    items += [
        (None, "😀, 日本語"),
        (25, "éa b"),
        (26, edge_cases[6][1]),
        (26, "w1 w1 w1 w1 w1"),
    ]
    rows = [(n, random_text(rng, 60, vocabulary=6)) for n in range(30)] + edge_cases
    rows += [
        (100 + n, f"x {text.upper().replace(' ', '_-')[n:]}.") for n, text in items[:12]
    ]
    with settings(spark, {BROADCAST_BYTES_CONF: broadcast_bytes}):
        result_df = measure_contamination(
            documents(spark, rows), make_benchmark_df(spark, items), size
        )
        assert values(result_df, *COLUMNS) == reference_overlaps(rows, items, size)


def test_saved_index_supports_exact_and_proximity_matches(spark, tmp_path):
    rows = [
        (1, "one two three four"),
        (2, "one two and three four"),
        (3, "one two a b three four"),
    ]
    PhraseIndex.build(documents(spark, rows), path=f"{tmp_path}/index")
    index = PhraseIndex.load(spark, f"{tmp_path}/index")
    items_df = make_benchmark_df(spark, rows[:1])
    for slop, expected in [(0, [(1,)]), (1, [(1,), (2,)])]:
        result_df = measure_contamination(index, items_df, slop=slop)
        assert values(result_df.filter("contaminated"), "doc_id") == expected


def test_join_spreads_skewed_term_across_partitions(spark):
    rng = Random(2)
    rows = [
        (n, " ".join(f"the {random_text(rng, 2, 500)}" for _ in range(50)))
        for n in range(200)
    ]
    shuffle_join_conf = {
        BROADCAST_BYTES_CONF: 0,
        ROWS_PER_TASK_CONF: 100,
        "spark.sql.shuffle.partitions": 60,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    index = PhraseIndex.build(documents(spark, rows))
    with settings(spark, shuffle_join_conf):
        postings_df = index.lists(index.vocabulary.filter("term != ''"))
        assert postings_df.count() == 30_000 and max_partition_rows(postings_df) < 3000


def test_match_at_end_of_long_text_scans_frequent_posting_lists_once(spark):
    rng = Random(3)
    leaked_text = f"rare {random_text(rng, 8, vocabulary=20)} rarer"
    index = PhraseIndex.build(
        documents(spark, [(1, f"{random_text(rng, 200_000, 20)} {leaked_text}")])
    )
    with metered(spark) as metrics:
        actual = values(
            measure_contamination(index, make_benchmark_df(spark, [(7, leaked_text)])),
            *COLUMNS,
        )
    assert actual == [(1, 200_010, list(range(200_000, 200_010)), ["7"])]
    assert metrics.rows_read < 1.1 * 200_010


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = documents(
        spark, [(1, "a leak"), (1, "clean"), (None, "LEAK!"), (None, "b"), (2, None)]
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(1, "leak")]))
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id", "text") == [(None, "b"), (1, "clean"), (2, None)]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    rows = [(1, "two words")]
    assert values(
        measure_contamination(documents(spark, rows), make_benchmark_df(spark, [])),
        *COLUMNS,
    ) == [(1, 2, [], [])]
    assert (
        measure_contamination(
            documents(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
