"""Default seasons and year ranges. Each can be overridden by an argument to the jobs that use it."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class YearRange:
    """A range of calendar years from ``first`` to ``last``, inclusive."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"A year range cannot start in {self.first} and end in {self.last}."
            )

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))

    def __str__(self) -> str:
        return f"{self.first}-{self.last}"

    @classmethod
    def parse(cls, text: str) -> "YearRange":
        """Parse a range such as ``2000-2019``, or a single year."""
        first, _, last = text.partition("-")
        return cls(int(first), int(last or first))

    def holds(self, column: str = "year") -> Column:
        """Return a predicate that is true when ``column`` is within the range."""
        return F.col(column).between(self.first, self.last)

    def each(self) -> Column:
        """Return an expression that explodes each row into one row per year in the range."""
        return F.explode(F.sequence(F.lit(self.first), F.lit(self.last)))

    def overlaps(self, other: "YearRange") -> bool:
        """Return whether the two ranges share at least one year."""
        return self.first <= other.last and other.first <= self.last


ALL_MONTHS = tuple(range(1, 13))
GROWING_MONTHS = (4, 5, 6, 7, 8, 9)

WEATHER_YEARS = YearRange(2000, 2025)
TRAIN_YEARS = YearRange(2000, 2019)
TEST_YEARS = YearRange(2020, 2025)

# Default year for what-if requests that omit one, capped at the panel's latest year.
PREFERRED_SCENARIO_YEAR = 2024

# Sentinel value that the weather service returns for missing measurements.
FILL_VALUE = -999.0

TOP_FEATURES = 15
SEED = 42
