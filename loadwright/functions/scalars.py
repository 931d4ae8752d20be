"""String, boolean and numeric helper expressions with well-defined null handling."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    concat,
    lit,
    lower,
    trim,
    try_divide,
    when,
)

# Wide enough for the product of two row counts, or for a sum of 64-bit values.
WIDE_INTEGER_TYPE = "decimal(38,0)"


def quoted(name: str) -> str:
    """Quote a column name so that it can safely contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def label(*parts: str | Column) -> Column:
    """Concatenate string literals and columns. Returns null if any part is null."""
    return concat(*(lit(part).cast("string") for part in parts))


def format_plain_number(number: Column) -> Column:
    """Format a number with no exponent, no trailing zeros and at most six decimal places."""
    return call_function("format_number", number, lit("0.######"))


def folded(text: Column | str) -> Column:
    """Trim and lowercase text so that variants in case and surrounding spaces compare equal."""
    return lower(trim(text))


def holds(condition: Column) -> Column:
    """Return true if ``condition`` is true, and false if it is false or null."""
    return coalesce(condition, lit(False))


def to_indicator(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return holds(condition).cast("int")


def differs_or_null(left: Column, right: Column) -> Column:
    """Return true if the values differ or either is null. Two nulls are not considered equal."""
    return ~holds(left == right)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(and_, conditions, lit(True))


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    (name, condition), *remaining_cases = cases.items()
    case_expr = when(condition, name)
    for name, condition in remaining_cases:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions, in the given order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in cases.items()))
    )


def total(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null for a zero or null denominator."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def sign_flip_residual(source: Column, target: Column) -> Column:
    """Return the difference that remains after negating ``target``, which is 0 for a pure sign flip."""
    return source + target


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values, and null for null input."""
    return F.abs(number.cast("double")) < float("inf")


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text that fully matches ``pattern`` and fits ``data_type``; otherwise return null.

    A plain cast is too lenient: it trims spaces and accepts signs, exponents and partial dates.
    """
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))
