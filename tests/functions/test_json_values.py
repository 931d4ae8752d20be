import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

from loadwright.functions.json_values import (
    integer,
    members,
    json_skeleton,
    parse_json_object,
    build_schema_from_paths,
)
from loadwright.workspace import create_local_df

SCHEMA = (
    StructType()
    .add("a", ArrayType(build_schema_from_paths(["a", "b.c"])))
    .add("b", BooleanType())
    .add("c", StringType())
)

KEYS = st.sampled_from(["a", "b", "c", "A", '":'])
FRACTIONS = st.floats(allow_nan=False, allow_infinity=False)
LEAVES = FRACTIONS | st.sampled_from(
    [None, True, False, 0, -12, "", "false", "[]", "1.50,", '{"a":1}', 'é\\":\n']
)
VALUES = st.recursive(
    LEAVES, lambda children: st.lists(children) | st.dictionaries(KEYS, children)
)


def read(spark, *bodies):
    df = create_local_df(spark, zip(bodies), "body string").select(
        parse_json_object("body", SCHEMA)
    )
    return [value and value.asDict(recursive=True) for (value,) in df.collect()]


def reference_parse(value, data_type):
    if isinstance(data_type, StringType) and not isinstance(value, str | None):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: reference_parse(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [reference_parse(item, data_type.elementType) for item in value]
    expected_type = {StringType(): str, BooleanType(): bool}.get(data_type)
    return value if type(value) is expected_type else None


# Each example runs a Spark job, so examples are deliberately large.
@settings(
    max_examples=25,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.data_too_large, HealthCheck.too_slow],
)
@given(
    st.lists(
        VALUES | st.fixed_dictionaries({"a": st.lists(VALUES), "c": VALUES}), min_size=8
    )
)
def test_parse_json_object_matches_python_reference(spark, documents):
    bodies = [json.dumps(document, indent=1) for document in documents]
    assert read(spark, *bodies) == [
        reference_parse(document, SCHEMA) for document in documents
    ]


def test_numbers_in_string_fields_keep_original_formatting(spark):
    literals = [
        "1.50",
        "1e3",
        "12345678.90",
        "-0",
        "0.1234567890123456789012",
        "1E999",
        '{"x":[2.50,"3.0"]}',
    ]
    assert [
        parsed["c"]
        for parsed in read(spark, *(f'{{"c": {text}}}' for text in literals))
    ] == literals


def test_only_a_single_well_formed_object_is_parsed(spark):
    # These bodies are intentionally malformed.
    malformed = [
        None,
        "",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        "{}}",
        "[{}]",
        "null",
        "{'c':1}",
    ]
    malformed += [
        '{"c":NaN}',
        '{"c":1,}',
        '{"c":01}',
        '{"x":"\t"}',
        '{"x":"\\q"}',
        '{"x":[tru]}',
    ]
    malformed += ["{1.5:2}", '{"c":01.5}', '{"c":1.}', '{"c":1e}', '{"c":-01}']
    assert read(spark, *malformed) == [None] * len(malformed)
    assert read(spark, " {}\n") == [{"a": None, "b": None, "c": None}]


def test_duplicate_key_uses_last_value_regardless_of_type(spark):
    actual = read(
        spark,
        '{"a": 1, "a": [{"a": 1, "a": null, "b": {"c": 1}, "b": {}}]}',
        '{"a": [{"b": {"c": 1}, "b": "x"}], "\\u0063": 1, "c": 2}',
        '{"a": [], "a": 1, "b": false, "b": "false"}',
    )
    assert actual == [
        {"a": [{"a": None, "b": {"c": None}}], "b": None, "c": None},
        {"a": [{"a": None, "b": None}], "b": None, "c": "2"},
        {"a": None, "b": None, "c": None},
    ]


def test_integer_accepts_only_digit_strings_in_int64_range(frame):
    valid_cases = {"7": 7, "-007": -7, str(-(2**63)): -(2**63), "0" * 30 + "1": 1}
    texts = [*valid_cases, str(2**63), "+1", " 1", "1\n", "1.0", "1e3", "٣", "", None]
    actual = frame("text string", *zip(texts)).select(integer(col("text"))).collect()
    assert [number for (number,) in actual] == [valid_cases.get(text) for text in texts]


def test_json_skeleton_keeps_only_keys_and_types(frame):
    df = frame("body string", ['{"a\\":1" : "x\\\\", "n":[-12.5e999,"y",true]}'])
    assert (
        df.select(json_skeleton("body")).first()[0]
        == '{"a\\":1" : "", "n":[1,"",true]}'
    )


def test_members_keeps_last_value_of_duplicate_key(frame):
    df = frame("body string", ['{"a":1,"b":{"c":2},"a":null}'])
    assert df.select(members("body")).first()[0] == [("b", '{"c":2}'), ("a", None)]
