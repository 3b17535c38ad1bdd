"""Model interface for the scoring, evaluation and what-if jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class NoImportancesError(ValueError):
    """Raised when a model does not provide feature importances."""


class YieldModel(ABC):
    """Predicts yield from state, year and growing-season weather."""

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column that is null if and only if an input is null. Unseen states are still scored."""

    @abstractmethod
    def importances(self) -> DataFrame:
        """Return the ``importance`` of each ``feature``, summing to 1. Raises ``NoImportancesError`` if unavailable."""

    def input_class(self, name: str) -> Column:
        """Return an input's equivalence class. Values share a class only if the model cannot distinguish them."""
        return F.col(name)
