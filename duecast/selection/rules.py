"""Feature selection thresholds."""

from __future__ import annotations

from dataclasses import dataclass

from duecast.models.learners import RandomForestLearner


@dataclass(frozen=True)
class SelectionRules:
    """Thresholds for the five selection steps, and the random forests that rank features and score each step's output.

    With ``flags_apart``, a binary flag's PSI and information value use separate bins for 0 and 1. Decile binning
    merges the two values, so most flags appear stable and are dropped as uninformative.
    """

    max_missing_share: float = 0.10
    max_psi: float = 0.15
    max_correlation: float = 0.90
    weakest_share: float = 0.10
    min_iv: float = 0.02
    flags_apart: bool = False
    ranking_forest: RandomForestLearner = RandomForestLearner(n_trees=200, max_depth=8)
    scoring_forest: RandomForestLearner = RandomForestLearner(n_trees=100, max_depth=6)


SELECTION_RULES = SelectionRules()
