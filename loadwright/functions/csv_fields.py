"""Column expressions for strict CSV parsing.

Spark's CSV parser silently repairs bad quoting and supports only one null token. These expressions
distinguish malformed records from valid ones, which determines whether a file can be loaded.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from loadwright.functions.scalars import holds

# Field values that are parsed as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")

INTEGER_PATTERN = "-?[0-9]{1,18}"
FLOAT_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Inferred column types, narrowest first. A column takes the widest type of any of its fields.
TYPE_NAMES = ("empty", "integer", "float", "text")

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def is_record(line: Column) -> Column:
    """Return false for an empty or whitespace-only line, and null for a null line."""
    starts_with_printable = line.between("!", "~")
    return starts_with_printable | line.rlike(r"(?U)\S")


def is_well_quoted(line: Column) -> Column:
    """Return true if quotes enclose only whole fields and every field that needs quoting is quoted."""
    is_plain = ~(line.contains('"') | line.contains("\n") | line.contains("\r"))
    return is_plain | line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def parse_fields(line: Column, null_words: Sequence[str] = NULL_TOKENS) -> Column:
    """Parse a correctly quoted line into an array of untrimmed field values.

    An unquoted empty field is always null, and so is any of ``null_words``, quoted or not.
    """
    quoted_null_tokens = [f'"{token}"' for token in null_words]
    max_token_bytes = max((len(token.encode()) for token in null_words), default=0)

    def parse_field(field: Column) -> Column:
        unquoted_value = when(~field.isin(quoted_null_tokens), _unquote(field))
        has_value = (octet_length(field) > max_token_bytes) | ~field.isin(
            "", *null_words
        )
        return when(field.startswith('"'), unquoted_value).when(has_value, field)

    return transform(_split_raw_fields(line), parse_field)


def field_count(line: Column) -> Column:
    """Return the number of fields in a correctly quoted line."""
    return size(_split_raw_fields(line))


def normalize_column_name(name: Column) -> Column:
    """Strip surrounding whitespace from a column name and lowercase it."""
    return lower(regexp_replace(name, r"(?U)\A\s+|\s+\z", ""))


def parse_header(header: Column) -> Column:
    """Return the normalized column names in a header line, or null if its quoting is invalid."""
    names = transform(
        _split_raw_fields(header), lambda field: normalize_column_name(_unquote(field))
    )
    return when(is_well_quoted(header), names)


def is_valid_header(names: Column) -> Column:
    """Return true if the result of ``parse_header`` is non-null and has no empty or duplicate names."""
    return holds(
        array_size(array_remove(array_distinct(names), "")) == array_size(names)
    )


def infer_type_rank(value: Column) -> Column:
    """Return the index in ``TYPE_NAMES`` of the narrowest type that can represent a field value."""
    return (
        when(value.isNull(), 0)
        .when(value.rlike(rf"\A{INTEGER_PATTERN}\z"), 1)
        .when(value.rlike(rf"\A{FLOAT_PATTERN}\z"), 2)
        .otherwise(3)
    )


def _split_raw_fields(line: Column) -> Column:
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
