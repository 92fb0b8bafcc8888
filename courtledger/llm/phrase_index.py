"""A positional inverted index with phrase and proximity search, in pure Spark SQL.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
Terms are counted before indexing so that postings can be partitioned by frequency band. A search
starts with the low-frequency bands and scans the high-frequency bands only once.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.llm.frames import ROW_KEY, select_keyed_texts, settle
from courtledger.operators.skew import lookup_join, rows_per_task
from courtledger.session import settings
from courtledger.sources.scratch import scratch_path

# Session config: the maximum size in bytes at which a join side is broadcast.
BROADCAST_BYTES_CONF = "spark.courtledger.phraseBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_ESTIMATED_ROW_BYTES = 100

_SEPARATOR_PATTERN = r"[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
# Band 0 holds end-of-document markers. Term frequency grows eightfold with each later band.
_FREQUENCY_BAND_EXPR = "IF(term = '', 0, 1 + CAST(log(8, frequency) AS INT))"
# One concurrent writer per band avoids sorting the postings before the partitioned write.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 24}
_POSTING_SCHEMA = "term string, doc_id bigint, text_key bigint, position int, band int"
_CANDIDATE_KEY = [*ROW_KEY, "phrase_id", "length", "start"]


def _split_raw_words(text: str) -> str:
    return f"array_remove(split({text}, '{_SEPARATOR_PATTERN}'), '')"


def _normalize_term(word: str) -> str:
    """Return SQL that lowercases A-Z only. ``lower`` is much faster, but safe only for ASCII."""
    ascii_lowered = f"translate({word}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(length({word}) = octet_length({word}), lower({word}), {ascii_lowered})"


def extract_terms(text: str) -> str:
    """Return SQL that tokenizes a text into an array of normalized index terms."""
    return f"transform({_split_raw_words(text)}, word -> {_normalize_term('word')})"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the size estimated by scanning ``df`` is within the limit."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES))
    )
    term_bytes = "octet_length(term)" if "term" in df.columns else "0"
    total_bytes = (
        df.selectExpr(f"sum({term_bytes} + {_ESTIMATED_ROW_BYTES}L)").first()[0] or 0
    )
    return F.broadcast(df) if total_bytes <= max_bytes else df


def _join_on_term(
    postings: DataFrame, lookup: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Join postings to ``lookup`` on term, broadcasting it if small or else salting skewed terms.

    The number of terms that exceed one partition's share of the postings is less than the number
    of shuffle partitions, which bounds the size of the broadcast table of salt counts.
    """
    if (hinted := broadcast_if_small(lookup)) is not lookup:
        return postings.join(hinted, "term")
    spark = postings.sparkSession
    total_postings = vocabulary.selectExpr("nvl(sum(frequency), 0)").first()[0]
    target_rows = max(
        rows_per_task(spark),
        total_postings // int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    hot_terms = vocabulary.filter(f"frequency > {target_rows}").selectExpr(
        "xxhash64(term) AS term_key", f"ceil(frequency / {target_rows}) AS slices"
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        keyed = add_columns(df, {"term_key": "xxhash64(term)"})
        salted = add_columns(
            keyed.join(F.broadcast(hot_terms), "term_key", "left"), {"salt": salt_expr}
        )
        return salted.drop("term_key", "slices")

    salted_postings = add_salt(
        postings, "pmod(xxhash64(text_key, position), nvl(slices, 1))"
    )
    replicated_lookup = add_salt(lookup, "explode(sequence(0, nvl(slices, 1) - 1))")
    return salted_postings.join(replicated_lookup, ["term", "salt"]).drop("salt")


def _intersect_postings(
    candidates: DataFrame, postings: DataFrame, query_terms: DataFrame, slop: int
) -> DataFrame:
    """Keep candidates where all ``needed`` query terms occur within ``slop`` of their offsets."""
    probes = add_columns(
        lookup_join(
            candidates,
            broadcast_if_small(query_terms.drop("length")),
            ["phrase_id"],
            "inner",
        ),
        {
            "position": f"explode(sequence(start + offset - {slop:d}, start + offset + {slop:d}))"
        },
    )
    matches = probes.join(postings, [*ROW_KEY, "position", "term"], "left_semi")
    match_counts = aggregate_by_key(
        matches, [*_CANDIDATE_KEY, "needed"], {"found": "size(collect_set(offset))"}
    )
    return match_counts.filter("found = needed").select(*_CANDIDATE_KEY)


@dataclass(frozen=True)
class PhraseIndex:
    """Stored postings, and the ``vocabulary`` of their terms with ``frequency`` and ``band``.

    A posting has a ``term``, ``band``, zero-based ``position``, ``doc_id`` and the row key. Each
    document also has an empty-term end marker just past its last word, which records its length.
    """

    postings: DataFrame
    vocabulary: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, terms: DataFrame | None = None, path: str | None = None
    ) -> PhraseIndex:
        """Index every row, in scratch space or at a new path that ``load`` can read later.

        If ``terms`` is given, only those terms are indexed, so only phrases made of them can match.
        """
        spark = docs.sparkSession
        path = path or scratch_path(spark, "index")
        words = select_keyed_texts(docs).selectExpr(
            "doc_id",
            "text_key",
            f"posexplode(array_append({_split_raw_words('text')}, '')) AS (position, word)",
        )
        words = words.selectExpr(
            f"{_normalize_term('word')} AS term", "doc_id", "text_key", "position"
        )
        counts = aggregate_by_key(words, ["term"], {"frequency": "count(1)"})
        if terms is not None:
            terms = settle(
                terms.select("term").union(spark.sql("SELECT ''")).distinct()
            )
            counts = counts.join(broadcast_if_small(terms), "term", "left_semi")
        vocabulary = settle(
            add_columns(counts, {"band": _FREQUENCY_BAND_EXPR}), f"{path}/vocabulary"
        )
        postings = _join_on_term(words, vocabulary.select("term", "band"), vocabulary)
        with settings(spark, _UNSORTED_WRITE_CONF):
            postings.write.parquet(f"{path}/postings", partitionBy="band")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Load a previously built index from ``path``."""
        postings = spark.read.schema(_POSTING_SCHEMA).parquet(f"{path}/postings")
        vocabulary = spark.read.parquet(f"{path}/vocabulary")
        return cls(add_columns(postings, {"id_key": ROW_KEY["id_key"]}), vocabulary)

    def documents(self) -> DataFrame:
        """Return each indexed row's ``doc_id``, row key and ``n_words``."""
        end_markers = self.postings.filter("band = 0")
        return end_markers.selectExpr(
            "doc_id", *ROW_KEY, "CAST(position AS BIGINT) AS n_words"
        )

    def lists(self, terms: DataFrame, row_keys: DataFrame | None = None) -> DataFrame:
        """Return postings for the given vocabulary entries, optionally filtered to ``row_keys``."""
        terms = terms.filter("band IS NOT NULL")
        bands = terms.selectExpr("collect_set(band)").first()[0]
        postings = self.postings.filter(F.col("band").isin(bands)).drop("band")
        if row_keys is not None:
            postings = postings.join(
                broadcast_if_small(row_keys), list(ROW_KEY), "left_semi"
            )
        return _join_on_term(postings, terms.select("term").distinct(), self.vocabulary)

    def _steps(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's terms with their ``offset`` and frequency ``rank`` (0 is rarest).

        Phrases with an out-of-vocabulary term cannot match and are dropped.
        """
        terms = phrases.selectExpr(
            "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        entries = settle(self.vocabulary.join(terms.select("term").distinct(), "term"))
        window_exprs = {
            "rank": "row_number() OVER (PARTITION BY phrase_id ORDER BY frequency, offset) - 1",
            "known": "count(1) OVER (PARTITION BY phrase_id)",
        }
        ranked = add_columns(
            lookup_join(terms, broadcast_if_small(entries), ["term"], "inner"),
            window_exprs,
        )
        return ranked.filter("known = length").drop("frequency", "known")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find every occurrence of the phrases (unique ``phrase_id``, array of ``terms``).

        Returns the row key, ``phrase_id``, ``length`` and ``start``. The rarest term's postings
        generate candidate start positions, and the second rarest prunes them. The long posting
        lists of the other terms are then needed only for the remaining documents. Each term may be
        up to ``slop`` words from its expected position relative to the rarest term.
        """
        query_terms = settle(self._steps(phrases))
        rare_postings = settle(self.lists(query_terms.filter("rank <= 1")))
        anchors = _join_on_term(
            rare_postings, query_terms.filter("rank = 0"), self.vocabulary
        )
        candidates = add_columns(anchors, {"start": "position - offset"}).select(
            *_CANDIDATE_KEY
        )

        # A phrase with too few terms for a stage reuses its last-ranked term.
        second_terms = add_columns(
            query_terms.filter("rank = least(1, length - 1)"), {"needed": "1"}
        )
        candidates = settle(
            _intersect_postings(candidates, rare_postings, second_terms, slop)
        )

        remaining_terms = query_terms.filter("rank >= least(2, length - 1)")
        remaining_terms = add_columns(
            remaining_terms, {"needed": "greatest(1, length - 2)"}
        )
        postings = self.lists(
            remaining_terms, settle(candidates.select(*ROW_KEY).distinct())
        )
        return _intersect_postings(candidates, postings, remaining_terms, slop)
