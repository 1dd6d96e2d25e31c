"""Arithmetic on short arrays, such as one day's values. Sums run in array order, so they are deterministic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_size,
    collect_list,
    explode,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)


def array_sum(values: Column) -> Column:
    """Return the sum of an array's elements as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of an array's elements, or null if the array is empty."""
    return try_divide(array_sum(values), array_size(values))


def array_argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def absolute_differences(left: Column, right: Column) -> Column:
    """Return the element-wise absolute difference of two arrays."""
    return zip_with(left, right, lambda a, b: F.abs(a - b))


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two arrays."""
    return array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def root_mean_square(values: Column) -> Column:
    """Return the root mean square of an array's elements."""
    return sqrt(array_mean(transform(values, lambda x: x * x)))


def collect_sorted(*fields: Column | str) -> Column:
    """Aggregate a group of bounded size into an array of structs, ordered by their fields."""
    return sort_array(collect_list(struct(*fields)))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression to block predicate pushdown, so downstream filters read it as a column.

    Spark pushes a filter below a projection by inlining the projected expression at every reference. It
    cannot do so through a generator, so wrapping the expression in one evaluates it only once per row.
    """
    return explode(array(expr))
