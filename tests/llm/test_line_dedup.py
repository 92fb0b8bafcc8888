from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from courtledger.llm.cuckoo import ShardedCuckooFilter
from courtledger.llm.line_dedup import LineIndex, dedup_lines
from courtledger.session import settings
from tests.llm.corpus import (
    ascii_lower,
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
)
from tests.support import explain_plan, values

COLUMNS = ("doc_id", "text", "n_lines", "dropped_lines")


def key_of(line: str) -> str:
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


def reference_line_dedup(rows, indexed_rows) -> list[tuple]:
    doc_ids_by_key = defaultdict(set)
    for doc_id, text in indexed_rows:
        for key in map(key_of, (text or "").split("\n")):
            if len(key) >= 40 and doc_id is not None:
                doc_ids_by_key[key].add(doc_id)
    max_id_by_key = {
        key: max(ids) for key, ids in doc_ids_by_key.items() if len(ids) >= 5
    }
    cleaned = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped = [
            n
            for n, line in enumerate(lines)
            if max_id_by_key.get(key_of(line), doc_id) != doc_id
        ]
        cleaned_text = "\n".join(
            line for n, line in enumerate(lines) if n not in dropped
        )
        cleaned.append((doc_id, cleaned_text if dropped else text, len(lines), dropped))
    return sort_rows(cleaned)


@pytest.fixture(scope="module")
def rows():
    rng = Random(5)
    shared_lines = [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        *(random_text(rng, 8) for _ in range(25)),
    ]

    def random_line() -> str:
        line = rng.choice(
            [
                rng.choice(shared_lines),
                rng.choice(shared_lines),
                random_text(rng, 9),
                "",
            ]
        )
        return rng.choice([line, f" {line}\r", line.replace("w", "W"), f"{line} "])

    generated = [
        (n, "\n".join(random_line() for _ in range(rng.randint(1, 9))))
        for n in range(70)
    ]
    return [
        *generated,
        *generated[:4],
        (None, generated[0][1]),
        (69, generated[1][1]),
        *edge_case_documents(),
    ]


def test_frequent_lines_are_kept_only_in_max_doc_id(spark, rows):
    cleaned_df = dedup_lines(documents(spark, rows))
    expected = reference_line_dedup(rows, rows)
    assert values(cleaned_df, *COLUMNS) == expected
    assert 20 < sum(bool(dropped) for *_, dropped in expected) < 70
    assert values(cleaned_df.select("row", "line_nos", "`a.b c`").distinct()) == [
        ("extra",) * 3
    ]


def test_index_supports_incremental_inserts_and_deletes(spark, rows, tmp_path):
    docs = documents(spark, rows)
    initial_rows = [row for row in rows if row[0] is not None and row[0] < 45]
    new_docs = documents(spark, [row for row in rows if row not in initial_rows])
    initial_index = LineIndex.empty(spark).insert(documents(spark, initial_rows))
    initial_index.insert(new_docs).insert(new_docs).save(f"{tmp_path}/index")
    full_index = LineIndex.load(spark, f"{tmp_path}/index")
    assert values(full_index.clean(docs), *COLUMNS) == reference_line_dedup(rows, rows)

    reverted_index = full_index.delete(new_docs)
    assert values(reverted_index.clean(docs), *COLUMNS) == reference_line_dedup(
        rows, initial_rows
    )
    assert values(reverted_index.counts) == values(initial_index.counts)
    assert (
        reverted_index.filters.probe(full_index.counts).count()
        == initial_index.common_keys
        < full_index.common_keys
    )


def test_index_adds_shards_when_filter_capacity_is_exceeded(spark):
    text = "\n".join(f"line {number}" for number in range(20_000))
    docs = documents(spark, [(1, text), (2, text)])
    index = LineIndex.empty(spark, min_documents=2, min_length=1).insert(docs)
    assert index.filters.shard_count == 3
    assert values(index.clean(docs), "n_dropped", "text") == [(0, text), (20_000, "")]


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**7])
def test_overfull_filter_has_no_false_negatives_and_supports_deletes(
    spark, broadcast_bytes
):
    def make_keys(start: int, end: int, member: bool = True):
        return spark.range(start, end).selectExpr("id AS key", f"{member} AS member")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        full_filter = ShardedCuckooFilter.empty(spark).changed(make_keys(0, 16_500))
        assert ("Broadcast" in explain_plan(full_filter.probe(make_keys(0, 9)))) == (
            broadcast_bytes > 0
        )
        assert full_filter.shards.first().stash
        assert full_filter.probe(make_keys(0, 16_500)).count() == 16_500
        assert full_filter.probe(make_keys(20_000, 120_000)).count() < 60
        after_delete = full_filter.changed(make_keys(0, 8000, member=False))
        assert after_delete.probe(make_keys(8000, 16_500)).count() == 8500
        assert after_delete.probe(make_keys(0, 8000)).count() < 10


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
