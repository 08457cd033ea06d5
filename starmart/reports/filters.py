"""User-selected filters shared by all reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Filters:
    """An inclusive range of invoice years and lists of allowed dimension values.

    A list that is ``None`` or empty applies no filter; a non-empty list also excludes nulls.
    Delivery method is an invoice attribute, so that filter does not apply to sales line reports.
    """

    years: tuple[int, int] | None = None
    categories: Sequence[str] | None = None
    territories: Sequence[str] | None = None
    delivery_methods: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if any(isinstance(values, str) for values in self.active_lists().values()):
            raise TypeError("A filter takes a list of names, not one string")

    def active_lists(self) -> dict[str, Sequence[str]]:
        """Return the non-empty value lists, keyed by the report column they filter."""
        values_by_column = {
            "category": self.categories,
            "salesterritory": self.territories,
            "delivery_method": self.delivery_methods,
        }
        return {column: values for column, values in values_by_column.items() if values}

    def keeps(self, column: str) -> Column:
        """Return the filter predicate for a report column, or literal true if it is unfiltered."""
        values = self.active_lists().get(column)
        return F.col(column).isin(*values) if values else F.lit(True)


NO_FILTERS = Filters()
