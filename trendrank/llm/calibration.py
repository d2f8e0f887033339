"""Calibrate classifier scores to probabilities with isotonic regression."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scores are clipped and rounded to limit the regression input to 4,001 weighted points.
_SCORE_LIMIT = 20.0
_SCORE_DECIMALS = 2


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear map from scores to probabilities, clamped at both ends."""

    scores: tuple[float, ...]
    probabilities: tuple[float, ...]

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)

    def threshold(self, probability: float) -> float:
        """Return the lowest score whose calibrated probability is at least ``probability``."""
        idx = int(np.searchsorted(self.probabilities, probability))
        if idx in (0, len(self.scores)):
            return np.inf if idx else -np.inf
        segment = slice(idx - 1, idx + 1)
        return float(
            np.interp(probability, self.probabilities[segment], self.scores[segment])
        )


def fit_calibration(scored_df: DataFrame) -> Calibration:
    """Fit on held-out ``score`` and ``label`` values. Empty input gives a constant 0.5."""
    clipped = F.greatest(F.lit(-_SCORE_LIMIT), F.least("score", F.lit(_SCORE_LIMIT)))
    points_df = scored_df.groupBy(F.round(clipped, _SCORE_DECIMALS).alias("score")).agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")
    )
    model = IsotonicRegression(featuresCol="score", weightCol="weight").fit(
        points_df.coalesce(1)
    )
    if len(model.boundaries) == 0:
        return Calibration((0.0,), (0.5,))
    return Calibration(
        tuple(map(float, model.boundaries)), tuple(map(float, model.predictions))
    )
