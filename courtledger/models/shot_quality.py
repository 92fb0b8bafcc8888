"""Estimate a shot's make probability from its distance and action type.

The model is a lookup table of make rates by distance band and action. Each rate is shrunk toward
its band's rate, and each band's toward the league rate, so rare and unseen shot types get a
sensible estimate. Fitting requires a single aggregation over the shots.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from courtledger.functions.columns import aggregate_by_key, add_columns
from courtledger.sources.scratch import materialize

# Weight of the prior, as a pseudo-count of shots.
PRIOR_SHOTS = 30
_BAND_FEET, _BANDS = 4, 10

# Band 0 holds shots with a null distance; the last band has no upper bound.
_SHOT_FEATURES = {
    "band": f"nvl2(shot_distance, least(greatest(shot_distance, 0) DIV {_BAND_FEET} + 1, "
    f"{_BANDS - 1}), 0)",
    "action": "coalesce(action_type, '')",
}


@dataclass(frozen=True)
class ShotModel:
    """Attempt and make counts by distance band and action, plus each band's make rate."""

    tallies: DataFrame
    band_rates: tuple[float, ...]

    def score(self, shots: DataFrame) -> DataFrame:
        """Add each shot's ``make_probability``, which lies strictly between 0 and 1."""
        prior_expr = f"array({', '.join(f'{rate}D' for rate in self.band_rates)})[band]"
        probability_expr = (
            f"(coalesce(makes, 0) + {PRIOR_SHOTS} * {prior_expr}) "
            f"/ (coalesce(attempts, 0) + {PRIOR_SHOTS}) AS make_probability"
        )
        with_counts = add_columns(shots, _SHOT_FEATURES).join(
            self.tallies, list(_SHOT_FEATURES), "left"
        )
        return with_counts.selectExpr(*shots.columns, probability_expr)


def fit_shot_model(shots: DataFrame) -> ShotModel:
    """Fit the model on shots with a known outcome."""
    training_df = add_columns(shots.filter("shot_made IN (0, 1)"), _SHOT_FEATURES)
    shot_counts = materialize(
        aggregate_by_key(
            training_df,
            _SHOT_FEATURES,
            {"attempts": "count(1)", "makes": "sum(shot_made)"},
        )
    )
    band_aggs = {"attempts": "sum(attempts)", "makes": "sum(makes)"}
    bands = aggregate_by_key(shot_counts, ["band"], band_aggs).collect()
    league_rate = (sum(band.makes for band in bands) + 1) / (
        sum(band.attempts for band in bands) + 2
    )
    rates = {
        band: (makes + PRIOR_SHOTS * league_rate) / (attempts + PRIOR_SHOTS)
        for band, attempts, makes in bands
    }
    return ShotModel(
        shot_counts, tuple(rates.get(band, league_rate) for band in range(_BANDS))
    )
