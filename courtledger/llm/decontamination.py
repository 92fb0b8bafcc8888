"""Benchmark contamination detection for training documents, using a positional index.

A window is ``window`` consecutive words of a benchmark item, or the entire item if it is shorter.
Items with null text or no words produce no windows. Rows sharing an ``item_id`` count as one item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtledger.functions.columns import (
    aggregate_by_key,
    add_columns,
    alias_expressions,
)
from courtledger.llm.frames import ROW_KEY, settle
from courtledger.llm.phrase_index import PhraseIndex, broadcast_if_small, extract_terms
from courtledger.operators.skew import lookup_join


def _extract_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct windows. Identical windows share a ``phrase_id`` across items."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.selectExpr(
        "CAST(item_id AS STRING)", f"{extract_terms('text')} AS words"
    )
    start_expr = f"explode(sequence(1, greatest(1, size(words) - {window - 1:d})))"
    windows = add_columns(
        items.filter("size(words) > 0"), {"start": start_expr}
    ).selectExpr("item_id", f"slice(words, start, {window:d}) AS terms")
    phrase_id_expr = "unhex(left(sha2(array_join(terms, ' '), 256), 24))"
    return settle(add_columns(windows, {"phrase_id": phrase_id_expr}).distinct())


def _search_windows(
    docs: DataFrame | PhraseIndex, windows: DataFrame, slop: int
) -> tuple[PhraseIndex, DataFrame]:
    if isinstance(docs, DataFrame):
        docs = PhraseIndex.build(docs, windows.selectExpr("explode(terms) AS term"))
    return docs, docs.search(windows.select("phrase_id", "terms").distinct(), slop)


def measure_contamination(
    docs: DataFrame | PhraseIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure benchmark overlap for each document in a DataFrame or a prebuilt index.

    Returns ``doc_id``, ``n_words``, ``hit_words`` (sorted zero-based positions covered by any
    window match), their count ``n_hit``, ``items`` (matched item ids as sorted strings) and a
    ``contaminated`` flag. ``slop`` allows matches whose words are slightly out of position.

    Rows are evaluated independently, even with duplicate or null ids. Null text has no words, and
    long texts are not truncated. Items with a null id count toward hits but are omitted from
    ``items``. Other columns are ignored. An empty benchmark flags no rows, and empty input returns
    an empty result.
    """
    windows = _extract_windows(benchmark, window)
    index, matches = _search_windows(docs, windows, slop)
    matches = settle(matches)
    positions = add_columns(
        matches, {"position": "explode(sequence(start, start + length - 1))"}
    )
    hits = aggregate_by_key(
        positions, ROW_KEY, {"positions": "sort_array(collect_set(position))"}
    )
    phrases = matches.select(*ROW_KEY, "phrase_id").distinct()
    items = aggregate_by_key(
        lookup_join(
            phrases, windows.select("phrase_id", "item_id"), ["phrase_id"], "inner"
        ),
        ROW_KEY,
        {"found": "sort_array(collect_set(item_id))"},
    )
    joined = (
        index.documents()
        .join(hits, list(ROW_KEY), "left")
        .join(items, list(ROW_KEY), "left")
    )
    hit_words_expr = (
        "filter(coalesce(positions, array()), at -> at BETWEEN 0 AND n_words - 1)"
    )
    return add_columns(joined, {"hit_words": hit_words_expr}).selectExpr(
        "doc_id",
        "n_words",
        "hit_words",
        "CAST(size(hit_words) AS BIGINT) AS n_hit",
        "coalesce(found, array()) AS items",
        "size(hit_words) > 0 AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows that match any benchmark window, leaving the rest unchanged."""
    _, matches = _search_windows(docs, _extract_windows(benchmark, window), slop)
    matched_keys = settle(matches.select(*ROW_KEY).distinct())
    rows = docs.selectExpr("struct(*) AS row", *alias_expressions(ROW_KEY))
    return rows.join(
        broadcast_if_small(matched_keys), list(ROW_KEY), "left_anti"
    ).select("row.*")
