"""Strict parsing of JSON bodies against a declared schema.

``from_json`` alone is not enough for responses from an external service: it ignores text after the
first value, and a single array element of the wrong type nulls out the whole array.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from loadwright.functions.scalars import cast_if_matches, quoted, to_sql_literal

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'misfit')"""
_END_SENTINEL = "loadwright_end_of_body"

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# Matches a key, a string value or a number. The groups capture the parts kept in the JSON skeleton.
_TOKEN = rf'("{_STRING_CONTENT}"\s*+:)|("){_STRING_CONTENT}("?)|-?([0-9])[0-9.eE+-]*+'

# The parser reformats these numbers, so they are passed through it as strings with a marker prefix.
_LOSSY_NUMBER = r"(?:-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|-0)(?=\s*+[,\]}])"
_NUMBER_MARKER = "loadwright_number:"
_UP_TO_NUMBER = (
    rf'\G((?:"{_STRING_CONTENT}"|(?!{_LOSSY_NUMBER})[^"])*+)({_LOSSY_NUMBER})'
)
_MARKED_NUMBER = rf'"{_NUMBER_MARKER}([^"]*+)"|\A{_NUMBER_MARKER}'
# Matches a reformatted number in a parsed body that has been cast to a string.
_SERIALIZED_NUMBER = r"[\[{ :,]-?[0-9]++\.[0-9E-]++[,\]}]|Infinity"
_NEGATIVE_ZERO = r"-0\s*+[,\]}]"


def build_schema_from_paths(paths: Iterable[str]) -> StructType:
    """Build a nested schema with a string field for each dotted path."""
    children: dict[str, list[str]] = {}
    for path in paths:
        key, _, rest = path.partition(".")
        children.setdefault(key, []).extend([rest] if rest else [])
    return StructType(
        [
            StructField(key, build_schema_from_paths(rest) if rest else StringType())
            for key, rest in children.items()
        ]
    )


def parse_json_object(body: str, schema: StructType) -> Column:
    """Parse a column containing exactly one well-formed JSON object, or return null for anything else.

    ``schema`` may use structs, arrays, booleans and strings. A type mismatch nulls only the affected
    value, except that a string field accepts any value as its JSON text. Numbers keep their original
    formatting, and duplicate keys resolve to the last value. A body that matches the schema and has
    no fractional number in a declared field is parsed once; all others are parsed level by level.
    """
    body = quoted(body)
    string_schema = _to_string_schema(schema)
    marked_body = f"""regexp_replace({body}, {to_sql_literal(_UP_TO_NUMBER)}, '$1"{_NUMBER_MARKER}$2"')"""
    fallback_sql = _parse_struct_sql(
        _parse_strict_sql(marked_body, string_schema),
        _from_json_sql(_json_skeleton_sql(body), string_schema),
        schema,
    )
    fast_path_sql = f"""transform(array({_parse_strict_sql(body, schema)}), whole -> if(
        string(whole) RLIKE {to_sql_literal(_SERIALIZED_NUMBER)} OR {body} RLIKE {to_sql_literal(_NEGATIVE_ZERO)},
        NULL, whole))[0]"""
    return F.expr(f"coalesce({fast_path_sql}, {fallback_sql})")


def integer(text: Column) -> Column:
    """Parse a JSON integer, quoted or not. Returns null if it is invalid or does not fit in 64 bits."""
    return cast_if_matches(text, "-?[0-9]+", "bigint")


def json_skeleton(json_col: str) -> Column:
    """Reduce well-formed JSON to a skeleton: keep keys, empty strings and truncate numbers to one digit.

    Parsed as text, the string ``"[]"`` and the array ``[]`` are identical; in the skeleton they differ.
    """
    return F.expr(_json_skeleton_sql(quoted(json_col)))


def members(json_col: str) -> Column:
    """Return an object's members as ``key`` and ``value`` strings, keeping the last of any duplicate keys."""
    return F.expr(
        f"""transform(array(from_json({quoted(json_col)}, 'map<string, string>')), found ->
                filter(map_entries(found), (member, place) -> NOT array_contains(
                    slice(map_keys(found), place + 2, size(found)), member.key)))[0]"""
    )


def json_type(value: str) -> Column:
    """Return the JSON type of each value in a column extracted as text from a ``json_skeleton``."""
    value = quoted(value)
    return F.expr(f"""CASE WHEN {value} IS NULL THEN 'null'
                 WHEN {value} = '' THEN 'string'
                 WHEN startswith({value}, '{{') THEN 'object'
                 WHEN startswith({value}, '[') THEN 'array'
                 WHEN {value} IN ('true', 'false') THEN 'boolean'
                 ELSE 'number' END""")


def _json_skeleton_sql(json_expr: str) -> str:
    return f"regexp_replace({json_expr}, {to_sql_literal(_TOKEN)}, '$1$2$3$4')"


def _from_json_sql(json_expr: str, data_type: DataType) -> str:
    return f"from_json({json_expr}, {to_sql_literal(data_type.json())}, {_STRICT_JSON_OPTIONS})"


def _parse_strict_sql(body: str, schema: StructType) -> str:
    """Build SQL that parses ``body``, yielding null unless it is exactly one object matching ``schema``.

    The body is wrapped in an array and followed by a sentinel. It has no trailing content only if
    the parser finds that sentinel as the second and last element.
    """
    item_schema = StructType([*schema, StructField(_END_SENTINEL, BooleanType())])
    wrapper_schema = (
        StructType().add("items", ArrayType(item_schema)).add("misfit", StringType())
    )
    wrapped_body = (
        f"""concat('{{"items":[', {body}, ',{{"{_END_SENTINEL}":true}}]}}')"""
    )
    fields = ", ".join(
        f"{to_sql_literal(name)}, frame.items[0].{quoted(name)}"
        for name in schema.names
    )
    return f"""transform(array({_from_json_sql(wrapped_body, wrapper_schema)}), frame -> if(
        frame.misfit IS NULL AND size(frame.items) = 2
            AND get(frame.items, 0) IS NOT NULL AND get(frame.items, 1).{_END_SENTINEL},
        named_struct({fields}), NULL))[0]"""


def _to_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, StringType()) for name in schema.names])


def _parse_struct_sql(raw_values: str, skeletons: str, schema: StructType) -> str:
    """Build SQL that assembles a struct from raw member values, taking JSON types from their skeletons."""
    fields = []
    for field in schema:
        name = quoted(field.name)
        value = _parse_value_sql(f"texts.{name}", f"shapes.{name}", field.dataType)
        fields.append(f"{to_sql_literal(field.name)}, {value}")
    # Single-element arrays bind both parse results to lambda variables, so each is evaluated once.
    return f"""zip_with(array({raw_values}), array({skeletons}), (texts, shapes) ->
        if(texts IS NOT NULL, named_struct({", ".join(fields)}), NULL))[0]"""


def _parse_value_sql(raw_value: str, skeleton: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"regexp_replace({raw_value}, {to_sql_literal(_MARKED_NUMBER)}, '$1')"
    if isinstance(data_type, BooleanType):
        return f"CASE {skeleton} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if isinstance(data_type, ArrayType):
        raw_values, skeletons = (
            _from_json_sql(expr, ArrayType(StringType()))
            for expr in (raw_value, skeleton)
        )
        element = _parse_value_sql("item", "item_shape", data_type.elementType)
        elements = (
            f"zip_with({raw_values}, {skeletons}, (item, item_shape) -> {element})"
        )
        return f"if(startswith({skeleton}, '['), {elements}, NULL)"
    if isinstance(data_type, StructType):
        raw_values, skeletons = (
            _from_json_sql(expr, _to_string_schema(data_type))
            for expr in (raw_value, skeleton)
        )
        return f"if(startswith({skeleton}, '{{'), {_parse_struct_sql(raw_values, skeletons, data_type)}, NULL)"
    raise TypeError(
        f"declare {data_type.simpleString()} as a string and convert it afterwards"
    )
