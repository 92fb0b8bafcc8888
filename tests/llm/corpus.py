"""Small synthetic corpora covering the edge cases that the operators must handle."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row key block shard count score lang_pred term position start length size digest tokens
    id_key text_key line_no line_nos n_lines n_words ids fingerprint predicted component_id root
""".split()

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def random_text(rng: Random, num_words: int, vocabulary: int = 100_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_documents(long_words: int = 3000) -> list[Document]:
    """Return rows with null, empty, long or non-ASCII text and duplicate, null or extreme IDs."""
    rng = Random(1)
    duplicate_text = random_text(rng, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "Éa b İKK \x00 \x1c\x85 😀 日本語 é x"),
        (9005, random_text(rng, long_words)),
        (9006, "x" * 20_000),
        *[(9007, duplicate_text)] * 2,
        (9007, random_text(rng, 30)),
        (None, duplicate_text),
        (None, None),
        (-(2**63), "lowest id"),
        (2**63 - 2, "LOWEST  id"),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame.

    Adds ``CONFLICTING_COLUMNS`` and a column whose name needs quoting, all set to ``"extra"``.
    """
    df = frame(
        spark, "doc_id long, text string", [{"doc_id": i, "text": t} for i, t in rows]
    )
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "a.b c"], F.lit("extra"))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, matching the order returned by ``values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
