"""Document scoring by code length under a pretrained PPM model, with a unigram baseline.

Both models treat a text as its words, with A-Z lowercased, followed by an end token. Both are
trained on the full corpus and stored as tables, regardless of size. During scoring, the most
frequent entries are broadcast and the remaining words and n-grams are joined against the tables.
The broadcast therefore handles the hot keys, and its size affects performance but not the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.llm.arrays import (
    as_lists,
    hash_strings,
    join_words,
    counts_to_offsets,
    split_batches,
    split_words,
)
from courtledger.llm.context_trees import (
    ContextTree,
    validate_order,
    extract_ngrams,
    count_keys,
)
from courtledger.llm.frames import select_id_and_text, settle
from courtledger.operators.skew import lookup_join

# Word hashes have the sign bit set to distinguish them from n-grams. The end token is just that bit.
_END_TOKEN_KEY = np.iinfo(np.int64).min

_PARTIAL_SCORE_SCHEMA = """doc_id bigint,
    word_count bigint, word_score double, word_rest array<bigint>,
    gram_count bigint, gram_score double, gram_rest array<bigint>"""


def _extract_keys(
    texts: pa.Array, order: int
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return the token keys and n-gram keys, each with their per-text counts."""
    words, counts = split_words(pc.ascii_lower(texts))
    tokens = np.insert(
        hash_strings(words).view(np.int64) | _END_TOKEN_KEY,
        counts_to_offsets(counts)[1:],
        _END_TOKEN_KEY,
    )
    return {
        "word": (tokens, counts + 1),
        "gram": extract_ngrams(join_words(words, counts), order),
    }


def _select_most_frequent(entries: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` top entries, with a count cutoff from a histogram (max 256 bins)."""
    entries = add_columns(entries, {"level": "floor(4 * log2(count))"})
    top_bins = []
    for bin_id, bin_size in sorted(
        entries.groupBy("level").count().collect(), reverse=True
    ):
        limit -= bin_size
        if limit < 0:
            break
        top_bins.append(bin_id)
    return (
        entries.where(entries.level.isin(top_bins))
        .select("key", "log_probability")
        .toArrow()
    )


def _compute_partial_scores(
    docs: DataFrame, frequent_entries: pa.Table, order: int
) -> DataFrame:
    """Return each row's partial scores from the broadcast entries, plus its unmatched keys."""
    broadcast_table = docs.sparkSession.sparkContext.broadcast(frequent_entries)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(broadcast_table.value["key"].to_numpy())
        log_probs = np.append(broadcast_table.value["log_probability"], 0)
        for batch in split_batches(batches, "text"):
            columns = {"doc_id": batch["doc_id"]}
            for kind, (keys, counts) in _extract_keys(batch["text"], order).items():
                codes, unique_keys = pd.factorize(keys)
                positions = index.get_indexer(unique_keys)
                offsets = counts_to_offsets(counts)[:-1]
                missing = (positions < 0)[codes]
                columns[f"{kind}_count"] = counts
                columns[f"{kind}_score"] = np.add.reduceat(
                    log_probs[positions][codes], offsets
                )
                columns[f"{kind}_rest"] = as_lists(
                    keys[missing], np.add.reduceat(missing, offsets)
                )
            yield pa.record_batch(columns)

    return select_id_and_text(docs).mapInArrow(score_partition, _PARTIAL_SCORE_SCHEMA)


@dataclass(frozen=True)
class LanguageModel:
    """A byte-level context tree and unigram counts trained on the same corpus."""

    tree: ContextTree
    words: DataFrame
    tokens: int
    vocabulary: int

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4) -> LanguageModel:
        """Train on the full ``text`` of every row, using contexts of up to ``order`` bytes.

        Duplicate rows count each time, and null text is treated as empty. Empty input produces an
        empty vocabulary and a uniform distribution over bytes.
        """
        validate_order(order)

        def count_partition_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_keys = (
                _extract_keys(batch["text"], order)
                for batch in split_batches(batches, "text")
            )
            return count_keys(
                keys for by_kind in batch_keys for keys, _ in by_kind.values()
            )

        texts = docs.selectExpr("coalesce(text, '') AS text")
        partial_counts = texts.mapInArrow(
            count_partition_keys, "key bigint, count bigint"
        )
        counts = settle(
            aggregate_by_key(partial_counts, ["key"], {"count": "sum(count)"})
        )
        words = counts.where("key < 0")
        n_tokens, vocab_size = words.selectExpr(
            "coalesce(sum(count), 0)", "count(1)"
        ).first()
        return cls(
            ContextTree.grow(counts.where("key > 0"), order),
            words,
            n_tokens,
            vocab_size,
        )

    def score(self, docs: DataFrame, broadcast_entries: int = 1 << 20) -> DataFrame:
        """Score each input row, including those with duplicate or null ids, ignoring other columns.

        ``score`` is the text's log10 probability under the tree, and ``bits_per_byte`` is its code
        length per byte, counting the end token. ``base_score`` is the log10 probability of its
        ``n_tokens`` tokens under a unigram model with add-one smoothing. That model is trained on
        ``train_tokens`` tokens, and ``n_known`` counts the text's in-vocabulary tokens.

        Null or empty text is scored as just the end token, and long texts are not truncated. Empty
        input returns an empty result. At most ``broadcast_entries`` 16-byte entries are broadcast.
        """
        smoothed_expr = (
            f"log10((coalesce(count, 0) + 1) / {self.tokens + self.vocabulary + 1}D)"
        )
        words = self.words.selectExpr(
            "key", "count", f"{smoothed_expr} AS log_probability"
        )
        deepest_edges = self.tree.edges.where(f"depth = {self.tree.order}")
        entries = words.union(deepest_edges.select("gram", "count", "log_probability"))
        partial_scores = _compute_partial_scores(
            docs, _select_most_frequent(entries, broadcast_entries), self.tree.order
        )
        partial_scores = settle(
            add_columns(partial_scores, {"row_no": "monotonically_increasing_id()"})
        )

        unmatched_words = partial_scores.selectExpr(
            "row_no", "explode(word_rest) AS key"
        )
        word_sums = aggregate_by_key(
            lookup_join(unmatched_words, self.words, ["key"]),
            ["row_no"],
            {"word_sum": f"sum({smoothed_expr})", "unknown": "count_if(count IS NULL)"},
        )
        unmatched_ngrams = partial_scores.selectExpr(
            "row_no", "explode(gram_rest) AS key"
        )
        ngram_sums = aggregate_by_key(
            lookup_join(
                unmatched_ngrams,
                self.tree.walk(unmatched_ngrams.select("key").distinct()),
                ["key"],
            ),
            ["row_no"],
            {"gram_sum": "sum(log_probability)"},
        )
        score_expr = "(gram_score + coalesce(gram_sum, 0))"
        joined = partial_scores.join(word_sums, "row_no", "left").join(
            ngram_sums, "row_no", "left"
        )
        return joined.selectExpr(
            "doc_id",
            "word_count AS n_tokens",
            "word_count - coalesce(unknown, 0) AS n_known",
            f"{self.tokens}L AS train_tokens",
            "word_score + coalesce(word_sum, 0) AS base_score",
            f"{score_expr} AS score",
            f"-{score_expr} * log2(10) / gram_count AS bits_per_byte",
        )
