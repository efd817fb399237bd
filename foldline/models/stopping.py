"""Early-stopping logic shared by boosting and neural network training."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The best and last steps (1-based) and whether early stopping was triggered."""

    best: int
    last: int
    early: bool


def find_early_stop(
    scores: Iterable[float], patience: int | None, maximize: bool = False
) -> EarlyStoppingResult:
    """Stop after ``patience`` consecutive steps without a strict improvement on the best score.

    ``scores`` is consumed lazily and is not read past the stopping step.
    """
    best_step, best_score, step = 0, 0.0, 0
    for step, score in enumerate(scores, start=1):
        if not best_step or (score > best_score if maximize else score < best_score):
            best_step, best_score = step, score
        elif step - best_step == patience:
            return EarlyStoppingResult(best_step, step, True)
    return EarlyStoppingResult(best_step, step, False)
