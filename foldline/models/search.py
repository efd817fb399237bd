"""Random hyperparameter search. Trials are independent, so they run concurrently."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foldline.functions.randomness import DEFAULT_SEED
from foldline.runtime import map_concurrently, create_small_df

Hyperparameters = dict[str, float | int]


@dataclass(frozen=True)
class ParamRange:
    """Sampling range for a hyperparameter: integer-valued if both bounds are ints, log-uniform if ``log`` is set."""

    low: float | int
    high: float | int
    log: bool = False

    @property
    def is_whole(self) -> bool:
        """Whether the range is integer-valued."""
        return isinstance(self.low, int) and isinstance(self.high, int)

    def at(self, quantile: float) -> float | int:
        """Map a quantile in [0, 1) to a value in the range."""
        high = self.high + 1 if self.is_whole else self.high
        value = (
            self.low * (high / self.low) ** quantile
            if self.log
            else self.low + (high - self.low) * quantile
        )
        return math.floor(value) if self.is_whole else value


@dataclass(frozen=True)
class TrialResult:
    """A trial's loss (None if there was no evaluation data) and the number of boosting rounds that achieved it."""

    loss: float | None
    rounds: int


@dataclass(frozen=True)
class Study:
    """The trials and results of a hyperparameter search."""

    space: Mapping[str, ParamRange]
    trials: list[Hyperparameters]
    outcomes: list[TrialResult]

    @property
    def best_no(self) -> int:
        """Index of the trial with the lowest loss. Ties resolve to the earliest trial."""
        losses = [
            math.inf if result.loss is None else result.loss for result in self.outcomes
        ]
        return losses.index(min(losses))

    @property
    def best_settings(self) -> Hyperparameters:
        """The best trial's hyperparameters and best number of boosting rounds, for refitting."""
        return {
            **self.trials[self.best_no],
            "rounds": self.outcomes[self.best_no].rounds,
        }

    def table(self, spark: SparkSession, loss_name: str) -> DataFrame:
        """Return one row per ``trial_no`` with its hyperparameters, its loss as ``loss_name``, and ``is_best``."""
        param_schema = ", ".join(
            f"{name} {'int' if bounds.is_whole else 'double'}"
            for name, bounds in self.space.items()
        )
        best_no = self.best_no
        rows = [
            (trial_no, *trial.values(), result.loss, trial_no == best_no)
            for trial_no, (trial, result) in enumerate(zip(self.trials, self.outcomes))
        ]
        return create_small_df(
            spark,
            rows,
            f"trial_no int, {param_schema}, {loss_name} double, is_best boolean",
        )


def sample_trials(
    space: Mapping[str, ParamRange], n_trials: int, seed: int = DEFAULT_SEED
) -> list[Hyperparameters]:
    """Sample hyperparameters deterministically. Increasing ``n_trials`` leaves the earlier trials unchanged."""
    rng = random.Random(seed)
    return [
        {name: bounds.at(rng.random()) for name, bounds in space.items()}
        for _ in range(n_trials)
    ]


def tune(
    spark: SparkSession,
    space: Mapping[str, ParamRange],
    objective: Callable[[Hyperparameters], TrialResult],
    n_trials: int,
    seed: int = DEFAULT_SEED,
) -> Study:
    """Evaluate ``objective`` on ``n_trials`` randomly sampled hyperparameter sets."""
    trials = sample_trials(space, n_trials, seed)
    return Study(space, trials, map_concurrently(spark, objective, trials))
