"""Compact output summaries for operators whose input is prepared by the caller.

Texts are reported as SHA-256 digests so that results can be compared across runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.llm.chat import ChatTemplate
from courtledger.llm.conversation_repair import ConversationRepair
from courtledger.llm.fingerprints import (
    fingerprint_to_hex,
    compute_containment,
    compute_fingerprint,
)
from courtledger.llm.whitening import identity_error, fit_whitener, whiten


def _hash_conversation_parts(parts: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
    """Aggregate to one row per ``conv_id``, hashing each of ``hash_cols`` in part order.

    Other numeric columns are summed and other string columns are concatenated. SHA-256 is
    sequential, so a conversation's parts stream through a single task, one batch at a time.
    """
    output_schema = parts.drop("part").schema.toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    agg_cols = [
        name for name in arrow_schema.names if name not in ("conv_id", *hash_cols)
    ]
    concat_cols = [
        name for name in agg_cols if pa.types.is_string(arrow_schema.field(name).type)
    ]

    def merge_parts(conv_id: int | None, rows: Iterator[dict]) -> dict:
        hashers = {name: sha256() for name in hash_cols}
        totals = {name: bytearray() if name in concat_cols else 0 for name in agg_cols}
        for row in rows:
            for name, hasher in hashers.items():
                hasher.update(row[name].encode())
            for name in agg_cols:
                totals[name] += row[name].encode() if name in concat_cols else row[name]
        return {"conv_id": conv_id, **totals} | {
            name: h.hexdigest() for name, h in hashers.items()
        }

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        merged = (merge_parts(*group) for group in groupby(rows, itemgetter("conv_id")))
        return (
            pa.RecordBatch.from_pylist(chunk, arrow_schema)
            for chunk in batched(merged, 10_000)
        )

    ordered = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part")
    )
    return ordered.mapInArrow(hash_partition, output_schema)


def compare_versions(versions: DataFrame) -> DataFrame:
    """Compute the containment of each row's ``text`` in its ``edited`` and ``next_text`` columns.

    Returns one row per input row. Null text is treated as empty, and other columns are ignored.
    """
    fingerprinted = versions.select(
        "doc_id",
        F.expr("CAST(length(coalesce(text, '')) AS BIGINT) AS n_chars"),
        F.expr("sha2(coalesce(edited, ''), 256) AS edited_sha256"),
        compute_fingerprint("text").alias("own"),
        compute_fingerprint("edited").alias("edited"),
        compute_fingerprint("next_text").alias("next"),
    )
    return fingerprinted.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_to_hex("own").alias("fingerprint"),
        fingerprint_to_hex("edited").alias("edited_fingerprint"),
        compute_containment("own", "edited").alias("near_edited"),
        compute_containment("own", "next").alias("near_next"),
    )


def parse_formatted_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each formatted conversation and summarize its turns and loss-masked text."""
    text = F.col("text")
    loss_texts = F.transform(
        "loss_spans",
        lambda span: template.unescape(
            F.substr(text, span.start + 1, span["end"] - span.start)
        ),
    )
    turns_expr = (
        "array_join(transform(messages, m -> concat(m.role, '\\n', m.text, '\\n')), '')"
    )
    parts = formatted.select(
        "conv_id",
        "part",
        template.parse(text).alias("messages"),
        F.array_join(loss_texts, "").alias("loss"),
        F.length(text).cast("bigint").alias("formatted_chars"),
    ).selectExpr(
        "conv_id",
        "part",
        "CAST(size(messages) AS BIGINT) AS n_turns",
        f"{turns_expr} AS turns_sha256",
        "CAST(length(loss) AS BIGINT) AS loss_chars",
        "loss AS loss_sha256",
        "formatted_chars",
    )
    return _hash_conversation_parts(parts, ["turns_sha256", "loss_sha256"])


def summarize_repair(repair: ConversationRepair, conv_ids: DataFrame) -> DataFrame:
    """Return the ``report`` columns, ``audit`` and ``repaired_sha256`` per requested ``conv_id``.

    The digest covers the repaired ``role:text`` lines. An id with no rows gets zero counts, an
    empty audit and the digest of the empty string.
    """
    lines_expr = (
        "array_join(transform(messages, m -> concat(m.role, ':', m.text)), '\\n')"
    )
    parts = add_columns(repair.parts(), {"lines": lines_expr})
    single_part = parts.where("parts = 1").selectExpr(
        "conv_id", "audit", "sha2(lines, 256) AS digest"
    )
    multi_part = add_columns(
        parts.where("parts > 1"), {"conversation": "struct(conv_id)"}
    )
    nonempty_parts = multi_part.where("audit RLIKE '[^D]'")
    first_parts = aggregate_by_key(
        nonempty_parts, ["conversation"], {"opening": "min(part)"}
    )
    separator_expr = "IF(part > opening AND lines != '', '\\n', '')"
    delimited_parts = multi_part.join(first_parts, "conversation", "left").selectExpr(
        "conv_id", "part", "audit", f"{separator_expr} || lines AS digest"
    )
    digests = single_part.union(_hash_conversation_parts(delimited_parts, ["digest"]))

    def with_join_key(df: DataFrame) -> DataFrame:
        return df.selectExpr("struct(conv_id) AS conversation", "* EXCEPT (conv_id)")

    report = repair.report()
    requested_keys = conv_ids.selectExpr("struct(conv_id) AS conversation").distinct()
    joined = requested_keys.join(with_join_key(report), "conversation", "left")
    return joined.join(with_join_key(digests), "conversation", "left").selectExpr(
        "conversation.conv_id",
        *(f"IF(audit IS NULL, 0, {name}) AS {name}" for name in report.columns[1:]),
        "coalesce(audit, '') AS audit",
        "coalesce(digest, sha2('', 256)) AS repaired_sha256",
    )


def compute_whitened_coordinates(vectors: DataFrame, components: int) -> DataFrame:
    """Return one row per valid integer ``embedding`` and leading ``component`` (one-based).

    Each row has the ``whitened`` coordinate, the vector count ``n``, the component's explained
    variance ratio, the fit's ``identity_error`` and the exact ``deviation``: the vector's squared
    distance from the mean, times n squared. ``deviation`` is null on bigint overflow.
    """
    model = fit_whitener(vectors, components=components)
    valid_vectors = vectors.select("vec_id", "embedding").where(
        model.is_usable("embedding")
    )
    entries = valid_vectors.selectExpr("posexplode(embedding) AS (place, entry)")
    dimension_sums = aggregate_by_key(
        entries, ["place"], {"total": "try_sum(entry)"}
    ).collect()
    totals = F.lit([total for _, total in sorted(dimension_sums)]).cast("array<bigint>")
    count = F.lit(model.count).cast("bigint")
    scaled_diffs = F.zip_with(
        "embedding",
        totals,
        lambda x, total: F.try_subtract(F.try_multiply(count, x), total),
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("bigint"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    rows = whiten(valid_vectors, model).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    variance_ratios = F.lit(model.explained.tolist()).cast("array<double>")
    # A non-outer explode would make Spark whiten each vector twice, once for the emptiness check.
    coordinates = rows.select("vec_id", "deviation", F.posexplode_outer("whitened"))
    return coordinates.where("pos IS NOT NULL").select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(variance_ratios, "pos").alias("explained"),
        F.lit(identity_error(valid_vectors, model)).alias("identity_error"),
    )
