"""The range of service dates that a job covers."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, sequence


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ``start`` and ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start on {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start}_{self.end}"

    def days(self) -> list[date]:
        """Return all dates in the period, in ascending order."""
        return [
            self.start + timedelta(offset)
            for offset in range((self.end - self.start).days + 1)
        ]

    def day_array(self) -> Column:
        """Return all dates in the period as an array column."""
        return sequence(lit(self.start), lit(self.end))

    def contains(self, date_col: Column) -> Column:
        """Return whether a date column falls within the period."""
        return date_col.between(self.start, self.end)
