"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.columns import identifier, alias_expressions
from courtledger.operators.ranking import first_per_key
from courtledger.session import settings
from courtledger.sources.scratch import materialize

# Distinguishes rows with duplicate or null ids. Unlike a row number, it is stable across retries.
ROW_KEY = {
    "id_key": "CAST(coalesce(doc_id, 0) AS BIGINT)",
    "text_key": "xxhash64(doc_id, text)",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the same columns as ``select_id_and_text``, plus the row key."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "coalesce(text, '') AS text",
        *alias_expressions(ROW_KEY),
    )


def annotate_documents(
    docs: DataFrame, results: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Left join ``results`` on the row key and add ``columns`` computed from them and ``row``.

    New columns replace existing ones of the same name; other document columns are unchanged.
    """
    rows = docs.select(
        F.struct("*").alias("row"), *map(F.expr, alias_expressions(ROW_KEY))
    )
    names = (name.lower() if name.lower() in columns else name for name in docs.columns)
    passthrough = {name: f"row.{identifier(name)}" for name in names}
    return rows.join(results, list(ROW_KEY), "left").selectExpr(
        *alias_expressions(passthrough | columns)
    )


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the first row by text for each id equal to its ``component_id``, plus null-id rows."""
    duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    rows = docs.filter("doc_id IS NOT NULL").selectExpr("doc_id", "struct(*) AS row")
    deduped = first_per_key(
        rows.join(duplicate_ids, "doc_id", "left_anti"), ["doc_id"], ["row.text"]
    )
    return deduped.select("row.*").union(docs.filter("doc_id IS NULL"))


def settle(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize the DataFrame and immediately delete its shuffle files to free disk space."""
    with settings(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: True}):
        return materialize(df, path)
