"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    explode,
    lit,
    make_valid_utf8,
    split,
    transform,
    try_divide,
    xxhash64,
)

from loadwright.functions.scalars import quoted

# ASCII whitespace, listed individually: Java regex uses a lookup table for these but tests ranges sequentially.
WHITE_SPACE = r" \t\n\x0B\f\r"


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(quoted(column)), lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, f"[{WHITE_SPACE}]"), "")


def row_key(docs_df: DataFrame) -> Column:
    """Build a row key from ``doc_id`` and a hash of all columns. It is never null, even if ``doc_id`` is."""
    cols = [F.col(quoted(name)) for name in docs_df.columns]
    digest = xxhash64(
        *(part for col in cols for part in (col.isNull(), col.cast("string")))
    )
    return F.struct("doc_id", digest.alias("digest"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for each array element wherever a lambda in ``body`` uses it.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def to_proportions(counts: Column) -> Column:
    """Divide each array element by the array's sum. Elements are null if the sum is zero."""

    def normalize(values: Column) -> Column:
        return let(
            array_sum(values),
            lambda total: transform(values, lambda count: try_divide(count, total)),
        )

    return let(counts, normalize)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any column with the same name.

    The ``explode`` stops Spark from inlining the expensive expression into downstream filters.
    """
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, explode(array(struct)))
    fields = {
        field: F.col(temp_col)[field]
        for field in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_col)
