"""Validate the models against brute-force solutions or by their accuracy on held-out games."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from courtledger import schemas
from courtledger.models import (
    forecast,
    identity,
    plus_minus,
    shot_quality,
    styles,
    team_strength,
)
from courtledger.models.cells import SpatialIndex
from courtledger.operators import distributions, teams
from courtledger.operators.players import MAIN_STATS
from courtledger.operators.skew import ROWS_PER_TASK_CONF
from courtledger.queries import models
from courtledger.queries.dataset import Dataset
from courtledger.session import settings
from tests.league import day, make_box_score_row
from tests.support import assert_same_rows, frame, metered, run_sql, sample_dir, values

TRAINING_FILTER = f"game_date < DATE '{models.HOLDOUT_START_DATE}'"


def test_team_ratings_satisfy_linear_system(spark):
    dataset = Dataset(spark, sample_dir("sf0.001"))
    ratings = models.team_strength_ratings(spark, dataset.feeds.root).collect()
    ratings_by_team = {row.team: row for row in ratings}
    results = (
        dataset.views.team_game_results()
        .dropna(subset=["team_pts", "opponent_pts"])
        .collect()
    )
    for team, row in ratings_by_team.items():
        team_games = [
            game
            for game in results
            if game.team == team and game.opponent in ratings_by_team
        ]
        margins = [game.team_pts - game.opponent_pts for game in team_games]
        opponent_rating_sum = sum(
            ratings_by_team[game.opponent].rating for game in team_games
        )
        assert (row.games, row.avg_margin) == (
            len(team_games),
            pytest.approx(np.mean(margins)),
        )
        assert (row.games + 1) * row.rating == pytest.approx(
            sum(margins) + opponent_rating_sum
        )
    assert len(ratings_by_team) > 10 and sum(
        row.rating for row in ratings
    ) == pytest.approx(0, abs=1e-9)


def test_team_ratings_exclude_non_league_teams_and_unscored_games(
    box_scores, team_info
):
    scores = [
        ("G1", "AAA", 9),
        ("G1", "GUEST", 1),
        ("G2", "AAA", 5),
        ("G2", "BBB", None),
    ]
    box_df = box_scores(
        [make_box_score_row(game, 1, team, 1, pts=pts) for game, team, pts in scores]
    )
    assert (
        team_strength.compute_strength_ratings(
            teams.compute_game_results(box_df), team_info
        ).count()
        == 0
    )


def dense_ridge_solution(box_rows) -> dict[int, float]:
    games = defaultdict(list)
    for row in box_rows:
        if row["team"] is not None:
            games[row["game_id"]].append(row)
    games = [rows for rows in games.values() if len({row["team"] for row in rows}) == 2]
    player_ids = sorted({row["player_id"] for rows in games for row in rows} - {None})
    design_matrix = np.zeros((len(games), len(player_ids)))
    margins = np.zeros(len(games))
    for i, rows in enumerate(games):
        for row in rows:
            sign = 1 if row["team"] == rows[0]["team"] else -1
            margins[i] += sign * (row.get("pts") or 0)
            if row["player_id"] is not None:
                design_matrix[i, player_ids.index(row["player_id"])] += (
                    sign * np.nan_to_num(row["min"]) / 48
                )
    normal_matrix = design_matrix.T @ design_matrix + plus_minus.PENALTY * np.eye(
        len(player_ids)
    )
    return dict(
        zip(
            player_ids,
            np.linalg.solve(normal_matrix, design_matrix.T @ margins),
            strict=True,
        )
    )


@pytest.mark.parametrize("rows_per_task", [1, 100])
def test_plus_minus_handles_edge_cases_with_and_without_slicing(
    spark, box_scores, rows_per_task
):
    box_rows = [
        *[make_box_score_row("G1", 1, "AAA", 1, pts=30, min=40.0)] * 2,
        make_box_score_row("G1", 1, "AAA", None, pts=7),
        make_box_score_row("G1", 1, "BBB", 2, pts=None),
        make_box_score_row("G1", 1, None, 8, pts=50),
        make_box_score_row("G2", 2, "BBB", 2, pts=20),
        make_box_score_row("G2", 2, "BBB", 3, pts=5, min=math.nan),
        make_box_score_row("G2", 2, "CCC", 1, pts=9),
        make_box_score_row("G2", 2, "BBB", 1, pts=2, min=4.0),
        make_box_score_row("G3", 3, "AAA", 4, pts=9),
        *(
            make_box_score_row("G4", 4, team, 5, pts=9)
            for team in ("AAA", "BBB", "CCC")
        ),
    ]
    with settings(spark, {ROWS_PER_TASK_CONF: rows_per_task}):
        ratings_df = plus_minus.compute_adjusted_plus_minus(box_scores(box_rows))
    playing_time = values(ratings_df, "player_id", "games", "minutes_played")
    assert playing_time == [(1, 2, 108.0), (2, 2, 48.0), (3, 1, 0.0)]
    ratings = dict(values(ratings_df, "player_id", "rating"))
    assert ratings == pytest.approx(
        dense_ridge_solution(box_rows), abs=plus_minus.TOLERANCE
    )


def test_plus_minus_iterations_do_not_shuffle_every_input_row(spark, box_scores):
    rng = random.Random(3)
    box_rows = [
        make_box_score_row(
            f"G{game}", 1, f"T{team}", team * 12 + roster_slot, pts=rng.randrange(20)
        )
        for game in range(400)
        for team in rng.sample(range(4), 2)
        for roster_slot in range(12)
    ]
    with settings(spark, {ROWS_PER_TASK_CONF: 300}), metered(spark) as metrics:
        ratings_df = plus_minus.compute_adjusted_plus_minus(box_scores(box_rows))
    ratings = dict(values(ratings_df, "player_id", "rating"))
    assert ratings == pytest.approx(
        dense_ridge_solution(box_rows), abs=plus_minus.TOLERANCE
    )
    assert metrics.rows_shuffled < 5 * len(box_rows)


def test_plus_minus_is_zero_for_single_tied_game(box_scores):
    box_df = box_scores(
        [
            make_box_score_row("G1", 1, "AAA", 1, pts=5),
            make_box_score_row("G1", 1, "BBB", 2, pts=5),
        ]
    )
    assert values(plus_minus.compute_adjusted_plus_minus(box_df), "rating") == [
        (0.0,),
        (0.0,),
    ]


def test_plus_minus_matches_dense_solution_on_sample_season(spark):
    data_dir = sample_dir("sf0.01")
    ratings = dict(
        values(models.adjusted_plus_minus(spark, data_dir), "player_id", "rating")
    )
    expected = dense_ridge_solution(run_sql("FROM box_scores", data_dir).to_pylist())
    assert ratings == pytest.approx(expected, abs=plus_minus.TOLERANCE)


def test_identity_resolution_handles_long_chains_and_common_names(box_scores):
    rng = random.Random(11)
    chain = rng.sample(range(-100, 100), 200)
    id_name_pairs = [
        (chain[n + offset], f"link {n}") for n in range(199) for offset in (0, 1)
    ]
    id_name_pairs += [(player, "crowded") for player in range(1000, 1300)]
    id_name_pairs += [
        (rng.randrange(2000, 2100), f"name {rng.randrange(100)}") for _ in range(120)
    ]
    id_name_pairs += [
        (3000, None),
        (3001, None),
        (3002, "Crowded"),
        (None, "crowded"),
        (None, "link 1"),
    ]

    components = {player: {player} for player, _ in id_name_pairs if player is not None}
    first_id_by_name = {}
    names_by_id = defaultdict(set)
    for player, name in id_name_pairs:
        if player is not None and name is not None:
            names_by_id[player].add(name)
            merged = (
                components[player]
                | components[first_id_by_name.setdefault(name, player)]
            )
            components.update(dict.fromkeys(merged, merged))

    box_rows = [
        make_box_score_row("G1", 1, "AAA", player, player_name=name)
        for player, name in id_name_pairs * 2
    ]
    assert values(identity.resolve_player_identities(box_scores(box_rows))) == sorted(
        (player, min(members), len(members), len(names_by_id[player]))
        for player, members in components.items()
    )


def make_style_vectors(spark, averages):
    stat_fields = ", ".join(f"{stat} double" for stat in MAIN_STATS)
    schema = f"player_name string, games_played long, {stat_fields}"
    rows = [
        {
            "player_name": f"P{i}",
            "games_played": 10,
            **dict(zip(MAIN_STATS, row, strict=True)),
        }
        for i, row in enumerate(averages)
    ]
    ineligible_rows = [
        {**dict.fromkeys(MAIN_STATS, 1.0), "player_name": "rookie", "games_played": 9},
        {**dict.fromkeys(MAIN_STATS, 1.0), "player_name": None, "games_played": 10},
        {"player_name": "no averages", "games_played": 10},
    ]
    return styles.build_style_vectors(frame(spark, schema, rows + ineligible_rows))


def lattice_with_duplicates() -> np.ndarray:
    averages = np.random.default_rng(2).gamma(2, [5, 2, 1, 0.3, 0], (400, 5)).round(1)
    return np.concatenate([averages, averages[:30], averages[[40] * 200]])


@pytest.mark.parametrize(
    ("averages", "players_per_cell"),
    [
        (lattice_with_duplicates(), 30),
        (lattice_with_duplicates()[:40], 2),
        (np.eye(5)[:3], 30),
        ([], 30),
    ],
)
def test_similar_players_are_exact_nearest_neighbours(
    spark, averages, players_per_cell
):
    with settings(spark, {ROWS_PER_TASK_CONF: 50}):
        vectors = make_style_vectors(spark, averages)
        rows = values(
            styles.find_similar_players(vectors, players_per_cell=players_per_cell)
        )
    assert len(rows) == len(averages) * min(len(averages) - 1, 3)
    assert len(
        {(name, neighbour) for name, _, neighbour, _ in rows if name != neighbour}
    ) == len(rows)
    for name, rank, neighbour, distance in rows:
        scaled = (averages - averages[int(name[1:])]) / np.maximum(
            averages.std(axis=0), 1e-9
        )
        distances = np.linalg.norm(scaled, axis=1)
        assert distance == pytest.approx(distances[int(neighbour[1:])])
        assert distance == pytest.approx(np.sort(distances)[rank])


def test_spatial_index_respects_cell_limit_for_clustered_points(spark):
    scale = "pow(0.001, id % 3)"
    points = spark.range(30_000).selectExpr(
        f"randn(1) * {scale} AS x", "IF(id < 9, 0D, 1e4) AS y"
    )
    cell_sizes = (
        SpatialIndex.fit(points, ["x", "y"], limit=100).points.groupBy("cell").count()
    )
    max_size, num_points, num_cells = cell_sizes.selectExpr(
        "max(count)", "sum(count)", "count(1)"
    ).first()
    assert max_size <= 100 and num_points == 30_000 and num_cells < 1000


def test_archetype_clusters_are_compact_and_stable(spark):
    vectors = styles.build_style_vectors(Dataset(spark, sample_dir("sf0.01")).players())
    clustered = (
        styles.cluster_archetypes(vectors).join(vectors, "player_name").toPandas()
    )
    points = clustered[list(MAIN_STATS)].to_numpy()
    labels = clustered.archetype.to_numpy()
    assert set(labels) == set(range(6)) and len(points) == vectors.count()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert clustered.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (clustered.distance**2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("players", [0, 1, 5])
def test_few_identical_players_share_one_archetype(spark, players):
    clustered = styles.cluster_archetypes(
        make_style_vectors(spark, np.ones((players, 5)))
    )
    assert values(clustered, "archetype", "distance") == [(0, 0.0)] * players


def training_mean(table: str, column: str, data_dir: str) -> float:
    return run_sql(
        f"SELECT avg({column}) FROM {table} WHERE {TRAINING_FILTER}", data_dir
    )[0][0].as_py()


def test_shot_model_beats_league_rate_baseline_on_holdout(spark):
    data_dir = sample_dir("sf0.01")
    scored = models.shot_make_model(spark, data_dir).toPandas()
    assert (
        len(scored)
        == run_sql(f"FROM shot_charts WHERE NOT {TRAINING_FILTER}", data_dir).num_rows
    )
    assert scored.make_probability.between(0, 1, inclusive="neither").all()
    labelled = scored.dropna(subset="shot_made")
    baseline = training_mean("shot_charts", "shot_made", data_dir)

    def log_loss(probability):
        return -np.log(
            np.where(labelled.shot_made == 1, probability, 1 - probability)
        ).mean()

    assert log_loss(labelled.make_probability) <= 0.96 * log_loss(baseline)
    assert labelled.make_probability.mean() == pytest.approx(
        labelled.shot_made.mean(), abs=0.03
    )


@pytest.mark.parametrize("makes", [0, 1000])
def test_shot_model_scores_any_shot_without_target_leakage(spark, makes):
    dunks = [{"action_type": "Dunk", "shot_distance": 0, "shot_made": 1}] * makes
    model = shot_quality.fit_shot_model(frame(spark, schemas.SHOT_CHARTS, dunks))
    shots = [
        {
            "action_type": action,
            "shot_distance": distance,
            "shot_made": made,
            "event_type": str(made),
        }
        for action in ("Dunk", "unseen", None)
        for distance in (None, -9, 0, 2**62)
        for made in (0, 1)
    ]
    scored = model.score(frame(spark, schemas.SHOT_CHARTS, shots))
    predictions = values(scored, "action_type", "shot_distance", "make_probability")
    assert len(predictions) == len(shots) and predictions[::2] == predictions[1::2]
    assert all(0 < probability < 1 for *_, probability in predictions)


def test_forecast_beats_league_mean_baseline_on_holdout(spark):
    data_dir = sample_dir("sf0.01")
    predictions = models.points_forecast(spark, data_dir)
    actuals_sql = (
        "SELECT player_id, game_id, game_date, max(pts) AS actual_pts FROM box_scores"
    )
    assert_same_rows(
        predictions.drop("predicted_pts"),
        run_sql(
            f"{actuals_sql} WHERE player_id IS NOT NULL AND NOT {TRAINING_FILTER} GROUP BY ALL",
            data_dir,
        ),
    )
    predictions_pdf = predictions.toPandas()
    baseline = training_mean("box_scores", "pts", data_dir)

    def rmse(predicted):
        return math.sqrt(((predictions_pdf.actual_pts - predicted) ** 2).mean())

    assert predictions_pdf.predicted_pts.between(0, 100).all()
    assert rmse(predictions_pdf.predicted_pts) <= 0.75 * rmse(baseline)


def test_forecast_ignores_same_day_and_future_results(box_scores):
    history = [
        make_box_score_row(f"G{n}", n, "AAA", player, pts=5 * player + n % 3)
        for n in range(1, 9)
        for player in (1, 2)
    ]
    model = forecast.fit_points_model(box_scores(history))

    def run_forecast(pts):
        holdout = [
            make_box_score_row("H1", 10, "AAA", 1, pts=pts),
            make_box_score_row("H2", 10, "AAA", 1, pts=pts),
        ]
        holdout += [
            make_box_score_row("H1", 10, "AAA", 99, pts=pts),
            make_box_score_row("H3", 11, "AAA", 1, pts=pts),
        ]
        predictions = model.forecast(box_scores(history + holdout), day(10)).where(
            "game_id <> 'H3'"
        )
        return values(predictions, "player_id", "predicted_pts")

    assert run_forecast(None) == run_forecast(60)
    assert [pts >= 0 for _, pts in run_forecast(None)] == [True] * 3


def test_active_player_estimates_are_within_five_percent_in_any_row_order(spark):
    box_df = spark.range(200_000).selectExpr(
        "CASE id % 100 WHEN 0 THEN NULL WHEN 1 THEN 'SMALL' ELSE 'BIG' END AS team",
        "IF(id % 100 = 1, NULL, id % 70001) AS player_id",
        "CAST(id DIV 5 AS STRING) AS game_id",
        "IF(id < 120000, DATE '2025-12-31', DATE '2026-01-01') AS game_date",
    )
    exact_counts = spark.sql(
        """
        SELECT team, month, count(1), count(DISTINCT player_id), count(DISTINCT game_id)
        FROM {lines} LATERAL VIEW explode(array('season', left(game_date, 7))) AS month
        WHERE team IS NOT NULL
        GROUP BY team, month
        """,
        lines=box_df,
    )
    for actual, expected in zip(
        values(distributions.active_players(box_df)), values(exact_counts), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)
    reordered_df = box_df.union(box_df).repartition(5, "game_id").coalesce(1)
    original_counts, reordered_counts = map(
        distributions.active_players, (box_df, reordered_df)
    )
    assert_same_rows(
        original_counts.drop("line_count"), reordered_counts.drop("line_count")
    )
