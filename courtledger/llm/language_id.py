"""Language identification: pick the language whose PPM context tree best compresses the text.

Text is normalized to lowercase alphabetic words so that digits, markup and case don't bias the
result. The most likely language may still be a poor fit, so a text is marked ``familiar`` only if
its bits per byte are below the midpoint between that language's training average and the cost of
unmodelled bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.llm.arrays import (
    join_words,
    counts_to_offsets,
    pack,
    apply_text_udf,
    split_batches,
    split_words,
    unpack,
)
from courtledger.llm.context_trees import (
    ContextTree,
    FrozenTree,
    validate_order,
    extract_ngrams,
    count_keys,
)
from courtledger.sources.scratch import create_small_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTER_PATTERN = r"\p{L}"
_LETTER_BYTE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)
# Multiplier on the sampling rate that would exactly fill a language's byte budget.
_OVERSAMPLING = 4
_MIN_SAMPLE_ROWS = 200
_BITS_PER_DIGIT = math.log2(10)
_UNMODELLED_BITS = 8
# Prevents a single rare letter from marking a very short text as unfamiliar.
_TOLERANCE_BITS = 16
_PREDICTION_SCHEMA = "struct<lang: string, score: double, familiar: boolean>"


def _extract_letter_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    data, sizes = unpack(pc.utf8_lower(texts))
    words, counts = split_words(pack(_LETTER_BYTE_TABLE[data], sizes).view(pa.string()))
    return extract_ngrams(
        pc.binary_join_element_wise(" ", join_words(words, counts), " ", ""), order
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language frozen trees and mean bits per byte (``usual_bits``), sorted by language."""

    languages: tuple[str, ...]
    trees: tuple[FrozenTree, ...]
    usual_bits: tuple[float, ...]
    order: int

    def _coded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts = _extract_letter_ngrams(texts, self.order)
        codes, unique_ngrams = pd.factorize(ngrams, sort=True)
        offsets = counts_to_offsets(counts)[:-1]
        per_language = (tree.walk(unique_ngrams)[codes] for tree in self.trees)
        return (
            np.array(
                [np.add.reduceat(log_probs, offsets) for log_probs in per_language]
            ),
            counts,
        )

    def log_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the log10 probability of each full text (column) under each language (row)."""
        return self._coded(texts)[0]

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        lang_ids, scores, familiar = (
            np.zeros(len(texts), dtype) for dtype in (np.int64, float, bool)
        )
        if self.trees and len(texts):
            has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                False
            )
            log_probs, sizes = self._coded(texts)
            lang_ids = has_letters * (log_probs.argmax(axis=0) + 1)
            scores = has_letters / (10 ** (log_probs - log_probs.max(axis=0))).sum(
                axis=0
            )
            thresholds = (
                np.array(self.usual_bits)[lang_ids - 1] + _UNMODELLED_BITS
            ) / 2
            familiar = has_letters & (
                -log_probs.max(axis=0) * _BITS_PER_DIGIT
                <= thresholds * sizes + _TOLERANCE_BITS
            )
        labels = pa.array([UNDETERMINED, *self.languages]).take(lang_ids)
        return pa.StructArray.from_arrays(
            [labels, scores, familiar], ["lang", "score", "familiar"]
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``lang``, its ``score`` and the ``familiar`` flag.

        The score is the language's probability among the trained languages, with ties broken by
        name. Returns ``und``, 0 and false if the text is null or has no letters, or if no languages
        were trained.
        """
        return apply_text_udf(
            self._predict, _PREDICTION_SCHEMA, F.make_valid_utf8(text)
        )


def _sample_training_texts(docs: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample distinct, untruncated texts by hash until each language's byte budget is filled."""
    labelled = docs.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
    agg_exprs = {
        "size": "sum(octet_length(text))",
        "texts": "approx_count_distinct(text)",
    }
    stats = aggregate_by_key(labelled, ["lang"], agg_exprs | {"rows": "count(1)"}).take(
        MAX_LANGUAGES + 1
    )
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(
            f"More than {MAX_LANGUAGES} languages: is lang the right column?"
        )

    byte_budget = sample_bytes // max(len(stats), 1)
    rates = [
        {
            "lang": lang,
            "rate": max(
                _OVERSAMPLING * byte_budget * n_rows / n_bytes, _MIN_SAMPLE_ROWS
            )
            / n_texts,
        }
        for lang, n_bytes, n_texts, n_rows in stats
    ]
    rates = create_small_dataframe(docs.sparkSession, rates, "lang string, rate double")
    hash_expr = "pmod(xxhash64(text), 1000000000000) / 1e12"
    sampled = (
        labelled.join(F.broadcast(rates), "lang")
        .where(f"{hash_expr} < rate")
        .distinct()
    )
    preceding_bytes = f"""sum(octet_length(text)) OVER (
        PARTITION BY lang ORDER BY {hash_expr}, text ROWS UNBOUNDED PRECEDING) - octet_length(text)"""
    return (
        add_columns(sampled, {"before": preceding_bytes})
        .where(f"before < {byte_budget}")
        .select("lang", "text")
    )


def fit_language_identifier(
    docs: DataFrame, order: int = 3, sample_bytes: int = 8 << 20
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, skipping rows with a null language or no letters.

    ``sample_bytes`` is split evenly across languages, though each language's last text may exceed
    its budget. This bounds the size of the trees, which have at most ``order + 1`` edges per byte.
    Duplicate texts count once.
    """
    validate_order(order)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            for lang in batch["lang"].unique():
                ngrams, _ = _extract_letter_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                )
                for counts in count_keys([ngrams]):
                    yield counts.append_column("lang", pa.repeat(lang, len(counts)))

    sample = _sample_training_texts(docs, sample_bytes)
    counts = sample.mapInArrow(count_ngrams, "key bigint, count bigint, lang string")
    forest = ContextTree.grow(counts, order, by=["lang"])
    edges = forest.edges.select(
        "lang", "gram", "depth", "count", "log_probability"
    ).toArrow()
    nodes = forest.nodes.toArrow()
    languages = sorted(nodes["lang"].unique().to_pylist())
    predicates = [pc.field("lang") == language for language in languages]
    trees = (
        FrozenTree(edges.filter(pred), nodes.filter(pred), order) for pred in predicates
    )
    deepest_edges = (
        edges.filter(pred & (pc.field("depth") == order)) for pred in predicates
    )
    log10_losses = (
        -np.average(table["log_probability"], weights=table["count"])
        for table in deepest_edges
    )
    mean_bits = tuple(float(loss) * _BITS_PER_DIGIT for loss in log10_losses)
    return LanguageIdentifier(tuple(languages), tuple(trees), mean_bits, order)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, preserving duplicate rows.

    Long texts are not truncated. Empty input returns an empty result.
    """
    prediction = identifier.predict("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose prediction is ``familiar`` and scores above ``min_score``, unchanged.

    This drops random letters, encoded data, unseen scripts and texts with no letters. If no
    languages were trained, only texts with no letters are dropped.
    """
    if not identifier.languages:
        return docs.where(F.col("text").rlike(_LETTER_PATTERN))
    prediction = identifier.predict("text")
    return docs.where(prediction["familiar"] & (prediction["score"] > min_score))
