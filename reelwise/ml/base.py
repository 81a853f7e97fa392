"""Base classes that let plain dataclasses serve as stages of a `pyspark.ml.Pipeline`."""

from __future__ import annotations

from pyspark.ml import Estimator, Model


class ConvergenceWarning(RuntimeWarning):
    """Training reached the maximum number of iterations before converging."""


class Learner(Estimator):
    def __post_init__(self) -> None:
        super().__init__()


class Fitted(Model):
    def __post_init__(self) -> None:
        super().__init__()


def require_rows(num_rows: int) -> None:
    if not num_rows:
        raise ValueError("there are no training rows")
