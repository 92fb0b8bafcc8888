"""Adjusted plus-minus: each player's effect on the margin, controlling for the others on court.

This is a ridge regression of game margins on the players' shares of playing time. With X as the
games-by-players design matrix, the ratings solve ``(X'X + penalty * I) ratings = X' margins``.
X'X has an entry for every pair of players who shared a game, so it is never materialized.

The conjugate gradient solver keeps every vector in a DataFrame. X is partitioned once into
equal-sized blocks, and a matrix-vector product shuffles one partial sum per game and per player in
each block. Lineups with the same players are co-located, which keeps the shuffle small regardless
of the block count. Partitioning only affects performance. Each job runs several iterations and
collects a few dozen dot products.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import numpy as np
from pyspark.sql import DataFrame

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.functions.metrics import GAME_MINUTES
from courtledger.operators.skew import lookup_join, rows_per_task
from courtledger.session import settings
from courtledger.sources.scratch import (
    materialize,
    materialize_with_metrics,
    short_lived_path,
)

log = logging.getLogger(__name__)

PENALTY = 10.0
# Maximum error allowed in any rating, in points.
TOLERANCE = 0.01
_MAX_JOBS = 200
# Higher matrix powers make the Krylov basis too ill-conditioned for double precision.
_STEPS_PER_JOB = 4
# Blocks with fewer entries don't justify the overhead of a separate task.
_MIN_BLOCK_SIZE = 50_000
# Tasks hold partial sums, not entries, and each lineup's sum covers at least five players.
_ENTRIES_PER_SUM = 5

# Teammates' shares are correlated, so only about this fraction of the X'X diagonal distinguishes
# them. Preconditioning with it instead of the full diagonal saves 20% of the iterations.
_OWN_PART = 0.2

# Adds a named column to the players DataFrame: the system matrix times an existing column.
_MatVec = Callable[[DataFrame, str, str], DataFrame]


def compute_adjusted_plus_minus(
    box_scores: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each player's games, minutes and rating per 48 minutes, using only two-team games."""
    entries, blocks = _build_design_matrix(box_scores)
    block_aggs = {
        "games": "count(1)",
        "minutes_played": "sum(minutes)",
        "squares": "sum(share * share)",
        "pull": "sum(share * margin)",
    }
    player_aggs = {
        name: f"sum({name})" for name in ("games", "minutes_played", "pull")
    } | {
        "scale": f"sqrt({_OWN_PART}D * sum(squares) + {penalty}D)",
        "blocks": "collect_list(block)",
    }
    block_totals = aggregate_by_key(entries, ["block", "player_id"], block_aggs)
    players = materialize(aggregate_by_key(block_totals, ["player_id"], player_aggs))
    with _build_matvec(entries, blocks, penalty) as matvec:
        initial_state = add_columns(
            players, {"solution": "0D", "residual": "pull / scale"}
        )
        solution = _solve_conjugate_gradient(initial_state, matvec, penalty * tolerance)
    ratings = players.join(solution, "player_id")
    return ratings.selectExpr(
        "player_id", "games", "minutes_played", "solution / scale AS rating"
    )


def _build_design_matrix(box_scores: DataFrame) -> tuple[DataFrame, int]:
    """Return the entries of X, partitioned by ``block``, and the number of blocks.

    Each entry holds a player's signed share of playing time, the game number and the game's margin.
    """
    spark = box_scores.sparkSession
    valid_df = box_scores.filter("team IS NOT NULL")
    team_aggs = {
        "points": "coalesce(sum(pts), 0)",
        "lines": "count(1)",
        "lowest_id": "min(player_id)",
    }
    games = aggregate_by_key(
        aggregate_by_key(valid_df, ["game_id", "team"], team_aggs),
        ["game_id"],
        {
            "teams": "count(1)",
            "lineup": "sum(lines)",
            "first_team": "min(team)",
            "first_squad": "min_by(lowest_id, team)",
            "second_squad": "max_by(lowest_id, team)",
            "margin": "CAST(min_by(points, team) - max_by(points, team) AS DOUBLE)",
        },
    )
    games = add_columns(
        games.filter("teams = 2"), {"game_no": "monotonically_increasing_id()"}
    )
    games, metrics = materialize_with_metrics(games, {"lines": "nvl(sum(lineup), 0)"})
    minutes_expr = "nanvl(min, 0D)"
    entries = aggregate_by_key(
        lookup_join(
            valid_df.filter("player_id IS NOT NULL"), games, ["game_id"], "inner"
        ),
        ["game_no", "margin", "player_id"],
        {
            "minutes": f"sum({minutes_expr})",
            "share": f"sum(IF(team = first_team, 1, -1) * {minutes_expr}) / {GAME_MINUTES}",
            "team_no": "min(hash(team))",
            "squad": "min(IF(team = first_team, first_squad, second_squad))",
        },
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism, metrics["lines"] // _MIN_BLOCK_SIZE
    )
    blocks = max(
        parallelism, metrics["lines"] // (_ENTRIES_PER_SUM * rows_per_task(spark)) + 1
    )
    # Range partitioning avoids skew by splitting players or games with very many entries.
    entries = entries.repartitionByRange(
        blocks, "team_no", "squad", "game_no", "player_id"
    )
    partitioned = add_columns(entries, {"block": "spark_partition_id()"}).drop(
        "team_no", "squad"
    )
    return materialize(partitioned), blocks


@contextmanager
def _build_matvec(entries: DataFrame, blocks: int, penalty: float) -> Iterator[_MatVec]:
    """Yield a matvec for ``X'X + penalty * I``, with rows and columns divided by their ``scale``.

    Matrix entries stay in their block's partition. Every iteration runs the same stages, so
    adaptive query execution is disabled.
    """

    def multiply(vector: DataFrame, join_key: str, *group_keys: str) -> DataFrame:
        build_side = vector.repartitionById(blocks, "block").hint("shuffle_hash")
        return aggregate_by_key(
            matrix.join(build_side, ["block", join_key]),
            group_keys,
            {"total": "sum(share * value)"},
        )

    def matvec(players: DataFrame, output_col: str, input_col: str) -> DataFrame:
        vector_exprs = (
            f"{input_col} / scale AS value",
            "player_id",
            "explode(blocks) AS block",
        )
        partial_sums = multiply(
            players.selectExpr(*vector_exprs), "player_id", "block", "game_no"
        )
        margin_exprs = (
            "sum(total) OVER (PARTITION BY game_no) AS value",
            "game_no",
            "block",
        )
        player_sums = multiply(
            partial_sums.selectExpr(*margin_exprs), "game_no", "player_id"
        ).hint("shuffle_hash")
        product = {output_col: f"(total + {penalty}D * {input_col} / scale) / scale"}
        return add_columns(players.join(player_sums, "player_id"), product).drop(
            "total"
        )

    conf_overrides = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": blocks,
        "spark.sql.requireAllClusterKeysForCoPartition": False,
        # Inferred filters could make identical subplans differ, so Spark would compute them twice.
        "spark.sql.constraintPropagation.enabled": False,
    }
    with settings(entries.sparkSession, conf_overrides):
        matrix = entries.select("block", "game_no", "player_id", "share")
        matrix = matrix.repartitionById(blocks, "block").persist()
        try:
            yield matvec
        finally:
            matrix.unpersist()


def _linear_combination(weights: np.ndarray, columns: Sequence[str]) -> str:
    terms = zip(weights.tolist(), columns, strict=True)
    return " + ".join(f"{weight!r}D * ({column})" for weight, column in terms)


def _solve_conjugate_gradient(
    state: DataFrame, matvec: _MatVec, max_residual_norm: float
) -> DataFrame:
    """Update ``solution`` until the norm of ``residual * scale`` is at most ``max_residual_norm``.

    Every eigenvalue of the unscaled system is at least the penalty, so each rating's error is
    bounded by that norm divided by the penalty. Following the s-step method of Chronopoulos and
    Gear (1989), each job builds a Krylov basis from the residual and computes all its dot products.
    The basis is made conjugate to the previous job's search directions, and the optimal step in its
    span is taken.
    """
    steps = range(_STEPS_PER_JOB)
    directions, images, products = (
        [f"{name}_{step}" for step in steps]
        for name in ("direction", "image", "product")
    )
    basis = ["residual", *products[:-1]]
    dot_exprs = ", ".join(
        f"sum({a} * {b})" for a in ("residual", *products, *images) for b in basis
    )
    state = add_columns(state, dict.fromkeys([*directions, *images], "0D"))
    gram_inv = np.zeros((_STEPS_PER_JOB, _STEPS_PER_JOB))
    with ExitStack() as cleanup:
        for job in range(_MAX_JOBS):
            residual_norm = state.selectExpr(
                "sqrt(nvl(sum(pow(residual * scale, 2)), 0))"
            ).first()[0]
            log.debug(
                "After %d steps the residual has length %g",
                job * _STEPS_PER_JOB,
                residual_norm,
            )
            if residual_norm <= max_residual_norm:
                return materialize(state.select("player_id", "solution"))

            # Exiting this block releases the previous job's scratch directory.
            with cleanup.pop_all() as previous_cleanup:
                state = state.repartition("player_id").persist()
                previous_cleanup.callback(state.unpersist)
                for output_col, input_col in zip(products, basis, strict=True):
                    state = matvec(state, output_col, input_col)
                path = cleanup.enter_context(
                    short_lived_path(state.sparkSession, "ratings")
                )
                state, metrics = materialize_with_metrics(
                    state, {"dots": f"array({dot_exprs})"}, path
                )

            dot_products = np.reshape(metrics["dots"], (-1, _STEPS_PER_JOB))
            rhs, (gram, cross_gram) = dot_products[0], np.split(dot_products[1:], 2)
            betas = -gram_inv @ cross_gram
            scaling = np.outer(*[gram.diagonal() ** -0.5] * 2)
            gram_inv = scaling * np.linalg.pinv(
                scaling * (gram + cross_gram.T @ betas), rcond=1e-12
            )
            direction_exprs, image_exprs = (
                [
                    f"{col} + {_linear_combination(beta, old_cols)}"
                    for col, beta in zip(new_cols, betas.T)
                ]
                for new_cols, old_cols in ((basis, directions), (products, images))
            )
            state = state.selectExpr(
                *("player_id", "blocks", "scale"),
                f"solution + {_linear_combination(gram_inv @ rhs, direction_exprs)} AS solution",
                f"residual + {_linear_combination(-gram_inv @ rhs, image_exprs)} AS residual",
                *(
                    f"{sql} AS {name}"
                    for sql, name in zip(
                        direction_exprs + image_exprs, directions + images
                    )
                ),
            )
    raise ArithmeticError(
        f"The ratings did not converge in {_MAX_JOBS * _STEPS_PER_JOB} steps"
    )
