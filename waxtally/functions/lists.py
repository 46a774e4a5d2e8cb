"""Array aggregations and null handling."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, collect_list, collect_set, sort_array


def collect_sorted_set(value: Column | str) -> Column:
    """Collect distinct non-null values into a sorted array. Use only on groups of bounded size."""
    return sort_array(collect_set(value))


def collect_sorted_list(value: Column | str) -> Column:
    """Collect non-null values into a sorted array. Use only on groups of bounded size."""
    return sort_array(collect_list(value))


def empty_array_if_null(values: Column | str) -> Column:
    """Replace a null string array with an empty array."""
    return coalesce(values, array().cast("array<string>"))
