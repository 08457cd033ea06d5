"""Sort orders shared by reports. Nulls sort as the largest value, as in some SQL databases."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_by_name(*name_cols: str) -> list[Column]:
    """Return an ascending sort order by code point, with nulls last."""
    return [F.asc_nulls_last(column) for column in name_cols]


def order_by_measure_desc(measure: str, *name_cols: str) -> list[Column]:
    """Return a descending sort order on ``measure``, nulls first, breaking ties by ``name_cols``."""
    return [F.desc_nulls_first(measure), *order_by_name(*name_cols)]
