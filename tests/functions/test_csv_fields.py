from itertools import product

from pyspark.sql.functions import col, when

from loadwright.functions.csv_fields import (
    is_valid_header,
    parse_fields,
    parse_header,
    is_well_quoted,
)


def reference_split(line: str) -> list[str | None] | None:
    """Split a CSV line into fields character by character. Return None if its quoting is malformed."""
    fields, state = [None], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, None], "start"
        elif character == '"' and state in ("start", "quoted"):
            fields[-1], state = fields[-1] or "", (
                "quoted" if state == "start" else "closed"
            )
        elif state == "quoted" or (character, state) == ('"', "closed"):
            fields[-1], state = fields[-1] + character, "quoted"
        elif state == "closed" or character in '"\n':
            return None
        else:
            fields[-1], state = (fields[-1] or "") + character, "plain"
    return None if state == "quoted" else fields


def test_parse_fields_matches_reference_on_all_short_lines(frame):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a",\n\\', repeat=length)
    ]
    line = col("line")
    fields = when(is_well_quoted(line), parse_fields(line, null_words=()))
    actual = dict(frame("line string", *zip(lines)).select(line, fields).collect())
    assert actual == {line: reference_split(line) for line in lines}


def test_null_markers_match_quoted_or_unquoted_but_not_padded(frame):
    df = frame("line string", ['NA,"N/A",NULL,null,NaN,"", NA,na,'])
    assert df.select(parse_fields(col("line"))).first()[0] == [None] * 6 + [
        " NA",
        "na",
        None,
    ]


def test_long_field_is_not_truncated(frame):
    long_value = 'a "b",\n' * 200_000
    line = col("line")
    df = frame("line string", ['1,"' + long_value.replace('"', '""') + '"'])
    assert df.select(is_well_quoted(line), parse_fields(line)).first() == (
        True,
        ["1", long_value],
    )


def test_header_names_are_trimmed_lowercased_and_must_be_unique(frame):
    headers = [' ID ,\tAGÊNCIA ,"Fee, net"', "A, a", "a,", " ", 'a,"b', None]
    names = parse_header(col("header"))
    actual = (
        frame("header string", *zip(headers))
        .select(names, is_valid_header(names))
        .collect()
    )
    assert actual[0] == (["id", "agência", "fee, net"], True)
    assert [is_valid for _, is_valid in actual[1:]] == [False] * 5
