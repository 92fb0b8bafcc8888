"""Playing-style clustering and similarity search on the five radar chart averages."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from courtledger.functions.columns import (
    aggregate_by_key,
    add_columns,
    alias_expressions,
)
from courtledger.models.cells import SpatialIndex
from courtledger.operators.players import MAIN_STATS
from courtledger.operators.ranking import top_n_per_key
from courtledger.operators.skew import lookup_join, rows_per_task
from courtledger.pages.overview import filter_qualified_players
from courtledger.sources.scratch import materialize, materialize_with_metrics

MIN_GAMES = 10
NUM_ARCHETYPES = 6
NUM_NEIGHBOURS = 3
PLAYERS_PER_CELL = 1000

_STATS = list(MAIN_STATS)
# The number of distances that a task holds in memory at a time.
_DISTANCE_BATCH_SIZE = 1_000_000


def build_style_vectors(players: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Return z-scores of the five averages for players with enough games and no missing stats."""
    qualified, moments = materialize_with_metrics(
        filter_qualified_players(players, min_games)
        .select("player_name", *_STATS)
        .dropna(),
        {
            f"{agg}_{stat}": f"{agg}({stat})"
            for stat in _STATS
            for agg in ("avg", "stddev_pop")
        },
    )

    def build_z_score(stat: str) -> str:
        mean = moments[f"avg_{stat}"]
        stddev = moments[f"stddev_pop_{stat}"]
        return f"({stat} - {mean}D) / {stddev}D" if stddev else "0D"

    return qualified.selectExpr(
        "player_name",
        *alias_expressions({stat: build_z_score(stat) for stat in _STATS}),
    )


def cluster_archetypes(
    vectors: DataFrame, num_clusters: int = NUM_ARCHETYPES, seed: int = 7
) -> DataFrame:
    """Return each player's k-means cluster and distance to its centroid."""
    if vectors.where(" OR ".join(f"{stat} <> 0" for stat in _STATS)).isEmpty():
        # All vectors equal the mean, and k-means needs at least two distinct points.
        return vectors.selectExpr("player_name", "0L AS archetype", "0D AS distance")
    points = vectors.withColumn("features", array_to_vector(F.array(*_STATS)))
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.02, predictionCol="archetype"
    )
    clustered = kmeans.fit(points).transform(points)
    centroids = aggregate_by_key(
        clustered, ["archetype"], {f"mean_{s}": f"avg({s})" for s in _STATS}
    )
    squared_dist = " + ".join(f"pow({stat} - mean_{stat}, 2)" for stat in _STATS)
    return clustered.join(F.broadcast(centroids), "archetype").selectExpr(
        "player_name",
        "CAST(archetype AS BIGINT) AS archetype",
        f"sqrt({squared_dist}) AS distance",
    )


def find_similar_players(
    vectors: DataFrame,
    k: int = NUM_NEIGHBOURS,
    players_per_cell: int = PLAYERS_PER_CELL,
) -> DataFrame:
    """Find the exact ``k`` nearest other players for each player, without comparing all pairs.

    The search runs once per distinct vector. Keeping ``k + 1`` players per vector as candidates is
    enough to supply every player's neighbours, however many duplicates there are.
    """
    candidates = top_n_per_key(vectors, _STATS, ["player_name"], k + 1, place="copy")
    neighbours = _find_neighbour_candidates(
        SpatialIndex.fit(candidates, _STATS, players_per_cell), k + 1
    )
    pairs = vectors.join(neighbours, _STATS).where("similar_name <> player_name")
    nearest = top_n_per_key(pairs, ["player_name"], ["distance", "similar_name"], k)
    return nearest.select("player_name", "place", "similar_name", "distance")


def _find_nearest_in_cell(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Find each query's ``k`` nearest candidates in its cell, salting cells with many queries."""

    def find_nearest(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if query_pdf.empty or candidate_pdf.empty:
            return pd.DataFrame()
        points = query_pdf[_STATS].to_numpy()
        targets = candidate_pdf[_STATS].to_numpy()
        top_k = min(k, len(targets))
        batch_size = max(_DISTANCE_BATCH_SIZE // len(targets), 1)
        indexes, distances = [], []
        for batch in np.split(points, range(batch_size, len(points), batch_size)):
            squared_dist = sum(
                (batch[:, [axis]] - targets[:, axis]) ** 2
                for axis in range(len(_STATS))
            )
            indexes.append(
                np.argpartition(squared_dist, top_k - 1, axis=1)[:, :top_k].copy()
            )
            distances.append(
                np.sqrt(np.take_along_axis(squared_dist, indexes[-1], axis=1))
            )
        return query_pdf.loc[query_pdf.index.repeat(top_k), _STATS].assign(
            similar_name=candidate_pdf["player_name"].to_numpy()[
                np.concatenate(indexes).ravel()
            ],
            distance=np.concatenate(distances).ravel(),
        )

    salt_aggs = {"parties": f"count(1) div {rows_per_task(queries.sparkSession)} + 1"}
    salt_counts = aggregate_by_key(queries, ["cell"], salt_aggs)

    def group_by_salted_cell(df: DataFrame, salt_expr: str) -> GroupedData:
        df = add_columns(
            lookup_join(df, salt_counts, ["cell"], "inner"), {"party": salt_expr}
        ).drop("parties")
        # Both sides share lineage, so re-alias the columns to avoid ambiguity in the cogroup.
        return df.toDF(*df.columns).groupBy("cell", "party")

    query_groups = group_by_salted_cell(
        queries, f"pmod(xxhash64({', '.join(_STATS)}), parties)"
    )
    candidate_groups = group_by_salted_cell(
        candidates, "explode(sequence(0, parties - 1))"
    )
    vector_schema = ", ".join(f"{stat} double" for stat in _STATS)
    output_schema = f"{vector_schema}, similar_name string, distance double"
    return query_groups.cogroup(candidate_groups).applyInPandas(
        find_nearest, output_schema
    )


def _find_neighbour_candidates(index: SpatialIndex, k: int) -> DataFrame:
    """Return a superset of the ``k`` nearest neighbours of each distinct vector.

    The first pass searches a vector's own cell for an upper bound on the distance to its true
    neighbours. The second pass searches only the cells within that radius.
    """
    queries = index.points.where("copy = 1").select(*_STATS, "cell")
    radius_expr = f"IF(count(1) < {k}, double('inf'), max(distance))"
    search_radii = aggregate_by_key(
        _find_nearest_in_cell(queries, index.points, k), _STATS, {"radius": radius_expr}
    )
    return _find_nearest_in_cell(
        materialize(index.reached(search_radii)), index.points, k
    )
