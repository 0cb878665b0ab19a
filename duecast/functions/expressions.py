"""Column expressions for flags, bucketing and safe arithmetic, with explicit null handling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    exp,
    get,
    lit,
    nanvl,
    rint,
    when,
)

Constant = int | float | str


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(value, lit(None))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def band(
    value: Column,
    compare: Callable[[Column, Constant], Column],
    thresholds: Sequence[tuple[Constant, Constant]],
    otherwise: Constant,
) -> Column:
    """Return the label of the first ``(threshold, label)`` where ``compare(value, threshold)`` is true. Preserves nulls."""
    case_expr = when(value.isNull(), None)
    for threshold, label in thresholds:
        case_expr = case_expr.when(compare(value, threshold), label)
    return case_expr.otherwise(otherwise)


def safe_divide(
    numerator: Column, denominator: Column, otherwise: float | None = 0.0
) -> Column:
    """Divide if the denominator is positive, else return ``otherwise``."""
    return when(denominator > 0, numerator / denominator).otherwise(otherwise)


def percent(part: Column, total: Column, otherwise: float | None = None) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return safe_divide(100.0 * part, total, otherwise)


def integer_divide(dividend: Column, divisor: object) -> Column:
    """Perform integer division without casting to double."""
    return call_function("div", dividend, lit(divisor))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match the condition, returning 0 if none match."""
    return F.sum(when(condition, value).otherwise(0))


def round_half_even(value: Column, places: int) -> Column:
    """Round a double half to even, avoiding the decimal arithmetic that makes ``bround`` slow."""
    return rint(value * 10.0**places) / 10.0**places


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-margin))


def double_array(values: Iterable[Column | str]) -> Column:
    """Combine the values, in order, into an ``array<double>`` column."""
    return array(*values).cast("array<double>")


def search_sorted(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements of a sorted array that are less than or equal to ``value``, using binary search."""
    steps = lit([2**power for power in reversed(range(max(max_size, 1).bit_length()))])

    def advance(position: Column, step: Column) -> Column:
        return when(
            get(sorted_array, position + step - 1) <= value, position + step
        ).otherwise(position)

    return aggregate(steps, lit(0), advance)
