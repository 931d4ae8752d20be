"""File name, schema and cast expressions for the six fields of the payments feed."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from loadwright.functions.csv_fields import (
    FLOAT_PATTERN,
    INTEGER_PATTERN,
    TIMESTAMP_PATTERN,
)
from loadwright.functions.scalars import to_sql_literal

# Expected name of the daily file, and the folder for weekend archives.
FILE_NAME = "pagamentos_d-1.csv"
ARCHIVE_FOLDER = "logs_cobranca"

PAYMENT_TYPES = {
    "payment_id": "bigint",
    "customer_id": "bigint",
    "amount": "double",
    "channel": "string",
    "paid_at": "timestamp_ntz",
    "note": "string",
}
PAYMENT_FIELDS = tuple(PAYMENT_TYPES)
PAYMENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PAYMENT_TYPES.items()
)

_TYPE_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "double": FLOAT_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN,
}
# Maps each declared type to the inferred types that can store its values losslessly.
_LOSSLESS_CASTS = {"bigint": ("integer",), "double": ("integer", "float")}


def build_field_cast_exprs(get_text_expr: Callable[[str], str]) -> list[str]:
    """Build SQL expressions that cast each field's raw text to its type. Invalid values become null."""
    cast_exprs = []
    for name, data_type in PAYMENT_TYPES.items():
        value_expr = text_expr = get_text_expr(name)
        if data_type in _TYPE_PATTERNS:
            pattern = to_sql_literal(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z")
            value_expr = f"if({text_expr} RLIKE {pattern}, try_cast({text_expr} AS {data_type}), NULL)"
        cast_exprs.append(f"{value_expr} AS {name}")
    return cast_exprs


def text_in_record(name: str) -> str:
    """Return SQL that looks up a field's raw text in ``fields`` by the normalized header ``names``."""
    return f"get(fields, int(array_position(names, '{name}')) - 1)"


def select_payment_fields(df: DataFrame) -> DataFrame:
    """Project a DataFrame with a source file's schema onto the payment schema. Missing columns are null."""
    dtypes = dict(df.dtypes)
    cast_exprs = build_field_cast_exprs(
        lambda name: f"nullif({name}, '')" if name in dtypes else "string(NULL)"
    )
    return df.selectExpr(
        *(
            (
                cast_expr
                if dtypes.get(name, "string") == "string"
                else f"CAST({name} AS {data_type})"
            )
            for cast_expr, (name, data_type) in zip(cast_exprs, PAYMENT_TYPES.items())
        )
    )


def resolve_storage_types(inferred_types: Mapping[str, str]) -> dict[str, str]:
    """Return the inferred types, using text where a payment field could lose data (e.g. a note of "007")."""

    def is_lossy(name: str, type_name: str) -> bool:
        return name in PAYMENT_TYPES and type_name not in _LOSSLESS_CASTS.get(
            PAYMENT_TYPES[name], ()
        )

    return {
        name: "text" if is_lossy(name, type_name) else type_name
        for name, type_name in inferred_types.items()
    }
