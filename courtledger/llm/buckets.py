"""Find exact similarity links in buckets of candidate documents, avoiding pair explosion.

A bucket's members are the rows with the same ``signature``. Each has a ``doc_id``, the ``size`` of
its token set, and a ``reach``: an upper bound on its overlap with any set for which this is the
first shared bucket. Links are rows of ``high`` and ``low`` ids, as returned by
``find_connected_components``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.llm.frames import settle
from courtledger.operators.components import update_connected_components
from courtledger.operators.ranking import first_per_key
from courtledger.operators.skew import lookup_join

SKETCH_WORDS = 16

# Buckets with more members than this are never self-joined directly.
_CROWD = 32
_MEMBERS_PER_SLICE = 1000
# A bucket is oversized if its pairs outnumber the postings that splitting it would create.
_OVERSIZED = "CAST(outsiders AS DOUBLE) * members > weight"
# A split may raise the pair count to this multiple of its minimum, as the next split may pay off.
_MOST_GROWTH = 2
# Two sets sharing at least this fraction of their token classes count as near-duplicates.
_FAMILY_SHARE = 0.6
# Splitting starts only if it could save more pairs than the documents have tokens. It stops when no
# bucket is oversized, or when two consecutive splits leave more than _MIN_PROGRESS of the pairs.
_AFFORDABLE_PAIRS = "nvl(sum(size), 0)"
_MIN_PROGRESS = 0.7
_MEMBER_COLUMNS = ("signature", "doc_id", "size", "reach")
_PAIRING_COLUMNS = (*_MEMBER_COLUMNS, "group", "members", "outsiders", "largest_group")


def sketch(tokens: np.ndarray) -> np.ndarray:
    """Build a parity bitmap whose Hamming distance is a lower bound on symmetric difference size."""
    num_bits = 64 * SKETCH_WORDS
    counts = np.bincount((tokens.view(np.int64) >> 20) % num_bits, minlength=num_bits)
    return np.packbits(counts % 2).view(np.int64)


def add_component_id(
    rows: DataFrame, links: DataFrame, id_col: str = "doc_id", name: str = "group"
) -> DataFrame:
    """Add the lowest id in the connected component of ``id_col`` as column ``name``."""
    joined = lookup_join(
        rows, links.selectExpr(f"high AS {id_col}", "low AS root"), [id_col]
    )
    return add_columns(joined, {name: f"coalesce(root, {id_col})"}).drop("root")


def filter_unconnected_pairs(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Return the pairs whose ``doc_id`` and ``partner`` are in different components."""
    with_components = add_component_id(
        add_component_id(pairs, links), links, "partner", "other_group"
    )
    return with_components.filter("group != other_group").select("doc_id", "partner")


def find_unresolved_buckets(members: DataFrame, weight: str = "1") -> DataFrame:
    """Return the members of buckets that contain more than one ``group``.

    Adds per-bucket statistics: ``members`` (row count), ``largest_group``, ``outsiders`` (rows
    outside that group) and the total ``weight``.
    """
    group_stats = aggregate_by_key(
        members,
        ["signature", "group"],
        {"count": "count(1)", "weights": f"sum({weight})"},
    )
    aggregations = {
        "members": "sum(count)",
        "outsiders": "sum(count) - max(count)",
        "largest_group": "max(struct(count, group)).group",
        "weight": "sum(weights)",
    }
    buckets = aggregate_by_key(group_stats, ["signature"], aggregations).filter(
        "outsiders > 0"
    )
    return lookup_join(members, buckets, ["signature"], "inner")


def split_buckets_by_size(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the small unresolved buckets, and each ``doc_id`` and ``group`` in the large ones.

    Within a small bucket, documents that also appear in large buckets count as one group, since
    the links between them are found separately.
    """
    large_bucket_docs = settle(
        members.filter(f"members > {_CROWD}").select("doc_id", "group").distinct()
    )
    if large_bucket_docs.isEmpty():
        return members.select(*_PAIRING_COLUMNS), large_bucket_docs
    markers = large_bucket_docs.selectExpr("doc_id", "0L AS crowd")
    small_buckets = members.filter(f"members <= {_CROWD}").join(
        markers, "doc_id", "left"
    )
    regrouped = small_buckets.selectExpr(
        *_MEMBER_COLUMNS, "coalesce(crowd, xxhash64(group)) AS group"
    )
    return (
        find_unresolved_buckets(regrouped).select(*_PAIRING_COLUMNS),
        large_bucket_docs,
    )


def find_cross_group_pairs(members: DataFrame, condition: str) -> DataFrame:
    """Return the cross-group pairs in each unresolved bucket that satisfy a SQL condition.

    The condition references one member's columns directly and the other's as fields of ``visitor``.
    The self-join is salted to limit skew, and a bucket's largest group is never joined to itself.
    """
    num_salts = f"ceil(members / {_MEMBERS_PER_SLICE})"
    salted = add_columns(members, {"slice": f"pmod(xxhash64(doc_id), {num_salts})"})
    replicated = members.filter("group != largest_group").selectExpr(
        "signature",
        f"explode(sequence(0, {num_salts} - 1)) AS slice",
        "struct(*) AS visitor",
    )
    return (
        salted.join(replicated, ["signature", "slice"])
        .filter("group = largest_group OR group < visitor.group")
        .filter(condition)
        .selectExpr("doc_id", "visitor.doc_id AS partner")
    )


def _add_token_classes(sets: DataFrame) -> DataFrame:
    """Give each set a ``member`` id and replace its tokens with equivalence ``classes``.

    A class groups the tokens that occur in exactly the same sets. Classes are sorted by ascending
    ratio of document frequency to class size, followed by an empty sentinel class. ``rest`` counts
    the tokens in a class and all later ones.
    """
    sets = add_columns(sets, {"member": "xxhash64(doc_id, size, tokens)"})
    sets = settle(first_per_key(sets, ["member"], ["doc_id"]))
    postings = sets.selectExpr("member", "explode(tokens) AS token")
    token_stats = aggregate_by_key(
        postings, ["token"], {"holders": "count(1)", "circle": "bit_xor(member)"}
    )
    classes = aggregate_by_key(
        token_stats.filter("holders > 1"),
        ["circle", "holders"],
        {"token": "min(token)", "width": "count(1)"},
    )
    suffix_size = (
        "sum(width) OVER (PARTITION BY member ORDER BY holders / width DESC, token)"
    )
    class_postings = add_columns(
        lookup_join(postings, settle(classes), ["token"], "inner"),
        {"rest": suffix_size},
    )
    sorted_classes = """array_append(sort_array(collect_list(struct(rest, width, token)), false),
        struct(0L AS rest, 0L AS width, 0L AS token))"""
    class_lists = aggregate_by_key(
        class_postings, ["member"], {"classes": sorted_classes}
    )
    return settle(
        sets.select("member", "doc_id", "group", "size").join(class_lists, "member")
    )


def _find_heterogeneous_buckets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the buckets in which two members sampled by hash are not near-duplicates.

    Most near-duplicates also share the next class, so splitting them would only multiply postings.
    """
    sample_hash = "xxhash64(member, signature)"
    sample_aggs = {
        "one": f"min_by(member, {sample_hash})",
        "other": f"max_by(member, {sample_hash})",
    }
    samples = aggregate_by_key(members, ["signature"], sample_aggs)
    for side in sample_aggs:
        classes = sets.selectExpr(f"member AS {side}", f"classes.token AS {side}s")
        samples = lookup_join(samples, classes, [side])
    overlap_ratio = (
        "size(array_intersect(ones, others)) / least(size(ones), size(others))"
    )
    heterogeneous = samples.filter(f"{overlap_ratio} < {_FAMILY_SHARE}")
    return settle(heterogeneous.selectExpr("signature", "true AS oversized"))


@dataclass(frozen=True)
class TokenSets:
    """Document token sets, which match when their Jaccard similarity is at least ``ratio``.

    ``rows`` has ``doc_id``, ``size``, ``tokens`` and ``sketch``. Tokens unique to one set may be
    omitted from the last two.
    """

    rows: DataFrame
    ratio: Fraction

    def _enough(self, overlap: str, total_size: str) -> str:
        """Build a SQL predicate for the Jaccard threshold, given two sets' overlap and summed size."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return f"{overlap} * {numerator + denominator}L >= ({total_size}) * {numerator}"

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the matching pairs as ``high`` and ``low`` ids with their ``jaccard`` similarity.

        ``partner`` may be a hot key, so it is joined last. Spark then sees the actual size of the
        skewed partitions and splits them.
        """
        sets = self.rows.select("doc_id", "size", "tokens")
        with_tokens = lookup_join(
            pairs.select("doc_id", "partner").distinct(), sets, ["doc_id"], "inner"
        )
        joined = lookup_join(
            with_tokens,
            sets.toDF("partner", "other_size", "other_tokens"),
            ["partner"],
            "inner",
        )
        overlap = "size(array_intersect(tokens, other_tokens))"
        return joined.filter(self._enough(overlap, "size + other_size")).selectExpr(
            "greatest(doc_id, partner) AS high",
            "least(doc_id, partner) AS low",
            f"{overlap} / (size + other_size - {overlap}) AS jaccard",
        )

    def connect(self, pairs: DataFrame, links: DataFrame) -> DataFrame:
        """Verify the candidate pairs and merge the matches into ``links``."""
        new_links = settle(self.verified(pairs).drop("jaccard"))
        return (
            links
            if new_links.isEmpty()
            else update_connected_components(links, new_links)
        )

    def reaching(self, postings: DataFrame) -> DataFrame:
        """Keep the postings that could match another in their bucket, and add its ``leader``.

        The smaller set of a match must have enough ``reach`` to match a set of its own size, so a
        member that can't match the ``smallest`` such set can be pruned. The leader has the highest
        reach-to-size ratio: in a cluster of near-duplicates, it is closest to all the others.
        """
        aggregations = {
            "postings": "count(1)",
            "smallest": f"min(IF({self._enough('reach', '2 * size')}, size, NULL))",
            "leader": "min(struct(-reach / size AS remoteness, size, doc_id))",
        }
        buckets = aggregate_by_key(postings, ["signature"], aggregations).filter(
            "postings > 1"
        )
        can_match = f"size >= smallest AND {self._enough('reach', 'size + smallest')}"
        return lookup_join(postings, buckets, ["signature"], "inner").filter(can_match)

    def candidates(self, members: DataFrame) -> DataFrame:
        """Return cross-group pairs in unresolved buckets that pass the reach and sketch filters."""
        sketches = self.rows.selectExpr("doc_id", "size(tokens) AS shared", "sketch")
        hamming_terms = (
            f"bit_count(sketch[{i}] ^ visitor.sketch[{i}])" for i in range(SKETCH_WORDS)
        )
        overlap_bounds = (
            "least(reach, visitor.reach)",
            f"((shared + visitor.shared - {' - '.join(hamming_terms)}) div 2)",
        )
        condition = " AND ".join(
            self._enough(bound, "size + visitor.size") for bound in overlap_bounds
        )
        return find_cross_group_pairs(
            members.select(*_PAIRING_COLUMNS).join(sketches, "doc_id"), condition
        )

    def _sub_buckets(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Index each member by every token class that could be the next one shared with a match."""
        numerator, denominator = self.ratio.as_integer_ratio()
        slack = f"matched + classes[next].rest - (size * {numerator} + {denominator - 1}) div {denominator}"
        prefix_classes = (
            f"slice(classes, next + 1, CAST(greatest({slack} + 1, 0) AS INT))"
        )
        postings = (
            members.select(
                "member", "signature", "matched", "next", "smallest", "growth_per_pair"
            )
            .join(sets, "member")
            .selectExpr("*", "size(classes) AS length")
            .selectExpr("*", f"posexplode({prefix_classes}) AS (skipped, class)")
            .filter(f"(matched + class.rest) * {denominator} >= size * {numerator}")
            .filter(self._enough("(matched + class.rest)", "size + smallest"))
            .selectExpr(
                *("member", "doc_id", "size", "group AS own_group", "growth_per_pair"),
                "signature AS parent",
                "xxhash64(signature, class.token) AS signature",
                "matched + class.rest AS reach",
                "matched + class.width AS matched",
                "least(next + skipped + 1, length - 1) AS next",
                "(length - next - skipped) / (class.rest + 1) AS classes_per_token",
            )
        )
        # If the matched classes alone meet the threshold, every member links to the leader.
        group_expr = "IF(reach = matched, IF(doc_id = leader.doc_id, 0, 1), own_group)"
        members = settle(
            add_columns(self.reaching(settle(postings)), {"group": group_expr}).drop(
                "leader"
            )
        )
        min_overlap = f"(size + smallest) * {numerator} / {numerator + denominator}"
        return settle(
            find_unresolved_buckets(
                members, f"1 + (reach - {min_overlap}) * classes_per_token"
            )
        )

    def _split_oversized(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Replace each oversized bucket with its sub-buckets, unless they produce too many pairs."""
        parents = members.filter("oversized")
        growth_per_pair = F.expr("greatest(growth, 1) / outsiders / members")
        children = self._sub_buckets(
            parents.withColumn("growth_per_pair", growth_per_pair), sets
        )
        splits = aggregate_by_key(
            children, ["parent"], {"growth": "sum(outsiders * growth_per_pair)"}
        )
        splits = settle(splits)
        within_limit = f"growth <= {_MOST_GROWTH}"
        rejected = splits.filter(f"NOT {within_limit}").selectExpr(
            "parent AS signature"
        )
        unsplit = lookup_join(parents, rejected, ["signature"], "left_semi")
        accepted = lookup_join(
            children, splits.filter(within_limit), ["parent"], "inner"
        )
        return (
            members.filter("NOT oversized")
            .union(unsplit.withColumn("oversized", F.lit(False)))
            .union(add_columns(accepted, {"oversized": _OVERSIZED}))
        )

    def thin_out(self, large_bucket_docs: DataFrame) -> DataFrame:
        """Re-bucket documents to reduce candidate pairs without losing any cross-group match.

        Sets are bucketed by the first token classes they share (prefix filtering), and each class
        a set skips lowers its ``reach``. A bucket is split by one more class while that is cheaper
        than generating its pairs, so prefixes only grow where many sets share them.
        """
        sets = _add_token_classes(
            self.rows.drop("sketch").join(large_bucket_docs, "doc_id")
        )
        initial_state = dict.fromkeys(
            ["signature", "matched", "smallest", "growth_per_pair"], "0L"
        )
        members = self._sub_buckets(
            add_columns(sets.select("member"), initial_state | {"next": "0"}), sets
        )
        heterogeneous = _find_heterogeneous_buckets(members.filter(_OVERSIZED), sets)
        members = lookup_join(
            add_columns(members, {"growth": "1D"}), heterogeneous, ["signature"]
        )
        members = members.fillna(False, "oversized")
        pair_budget = sets.selectExpr(_AFFORDABLE_PAIRS).first()[0]
        history = [math.inf, math.inf]
        while True:
            total_pairs, oversized_pairs = members.selectExpr(
                "nvl(sum(double(outsiders)), 0)",
                "nvl(sum(IF(oversized, outsiders, 0D)), 0)",
            ).first()
            if (
                oversized_pairs <= pair_budget
                or total_pairs > _MIN_PROGRESS * history[-2]
            ):
                return members.select(*_PAIRING_COLUMNS)
            members = settle(self._split_oversized(members, sets))
            pair_budget, history = 0, [*history, total_pairs]
