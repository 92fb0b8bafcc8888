from __future__ import annotations

import math
from itertools import groupby
from random import Random

import pytest

from courtledger.llm.substring_dedup import (
    remove_duplicate_substrings,
    compute_repeat_lengths,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
    split_words,
)
from tests.support import explain_plan, sample_dir, values


def reference_substring_dedup(rows, window_size: int) -> list[tuple]:
    def sliding_windows(text: str | None) -> list[tuple]:
        words = split_words(text)
        return [
            tuple(words[n : n + window_size])
            for n in range(len(words) - window_size + 1)
        ]

    def rank(doc_id: int | None) -> float:
        return math.inf if doc_id is None else doc_id

    min_rank_by_window, results = {}, []
    for doc_id, text in rows:
        for window in sliding_windows(text):
            min_rank_by_window[window] = min(
                min_rank_by_window.get(window, math.inf), rank(doc_id)
            )
    for doc_id, text in rows:
        words, seen, removed = split_words(text), set(), set()
        for start, window in enumerate(sliding_windows(text)):
            if window in seen or min_rank_by_window[window] < rank(doc_id):
                removed.update(range(start, start + window_size))
            seen.add(window)
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        )
        cleaned_text = " ".join(
            word for n, word in enumerate(words) if n not in removed
        )
        results.append(
            (
                doc_id,
                cleaned_text,
                len(words),
                len(removed),
                [(r[0], r[-1] + 1) for r in runs],
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize(("window", "shortest"), [(20, 5), (8, 1), (7, 5), (1, 5)])
def test_dedup_matches_sliding_window_reference(spark, window, shortest):
    rng = Random(window)
    source_words = random_text(rng, 300, vocabulary=4).split()

    def random_excerpt() -> str:
        start = rng.randrange(280)
        return " ".join(source_words[start : start + rng.randint(5, 45)])

    texts = [
        f"{random_excerpt()}\n{random_text(rng, n % 9)}\t{random_excerpt()}"
        for n in range(80)
    ] + ["la " * 70]
    rows = (
        list(zip(rng.sample(range(-50, 500), len(texts)), texts))
        + edge_case_documents()
    )
    cleaned_df = remove_duplicate_substrings(documents(spark, rows), window, shortest)
    assert values(cleaned_df) == reference_substring_dedup(rows, window)


def test_long_duplicate_text_is_kept_only_in_min_doc_id(spark):
    text = random_text(Random(1), 300_000)
    cleaned_df = remove_duplicate_substrings(
        documents(spark, [(n, text) for n in (3, 1, 2)])
    )
    assert values(cleaned_df, "doc_id", "n_removed") == [
        (1, 0),
        (2, 300_000),
        (3, 300_000),
    ]


def test_all_levels_reuse_one_text_shuffle(spark):
    cleaned_df = remove_duplicate_substrings(
        spark.read.parquet(f"{sample_dir('sf0.001')}/documents.parquet")
    )
    cleaned_df.collect()
    assert explain_plan(cleaned_df).partition("Initial Plan")[0].count("FileScan") == 1


def test_window_length_doubles_until_no_repeats_remain(spark):
    rng = Random(2)
    shared_words = random_text(rng, 45).split()
    overlap_sizes = {1: 45, 2: 45, 3: 19, 4: 5, 5: 4}
    rows = [
        (doc_id, " ".join([random_text(rng, 9), *shared_words[:size]]))
        for doc_id, size in overlap_sizes.items()
    ]
    lengths = compute_repeat_lengths(documents(spark, [*rows, (None, None)]))
    assert values(lengths) == [(None, 0), (1, 40), (2, 40), (3, 10), (4, 5), (5, 0)]


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
    assert compute_repeat_lengths(documents(spark, [])).collect() == []
