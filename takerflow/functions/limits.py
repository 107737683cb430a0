"""Row limits for requests."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from takerflow.functions import ColumnOrName, as_column


@dataclass(frozen=True)
class LimitRange:
    """A range of valid limits. Out-of-range values fall back to the default and are not clamped."""

    least: int
    most: int
    default: int

    def accepts(self, limit: ColumnOrName) -> Column:
        """Check whether a limit is in range; null if none was given."""
        return as_column(limit).between(self.least, self.most)

    def granted(self, limit: ColumnOrName) -> Column:
        """Return the effective limit for each row's request."""
        return F.when(self.accepts(limit), as_column(limit)).otherwise(self.default)

    def grant(self, limit: int | None) -> int:
        """Return the effective limit for a single request."""
        return (
            limit
            if limit is not None and self.least <= limit <= self.most
            else self.default
        )


BAR_LIMIT = LimitRange(least=10, most=100, default=10)
PAGE_LIMIT = LimitRange(least=500, most=1000, default=1000)
