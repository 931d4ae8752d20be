from datetime import datetime

from pyspark.sql.functions import col, lit

from loadwright.functions.dates import archive_name, route
from loadwright.functions.scalars import (
    label,
    differs_or_null,
    format_plain_number,
    safe_divide,
    to_sql_literal,
)


def test_nulls_and_zero_divisors(frame):
    a, b = col("a"), col("b")
    df = frame("a int, b int", (1, 1), (1, 0), (None, 1), (None, None))
    assert df.select(
        differs_or_null(a, b), safe_divide(a, b), label("a=", a)
    ).collect() == [
        (False, 1.0, "a=1"),
        (True, None, "a=1"),
        (True, None, None),
        (True, None, None),
    ]


def test_format_plain_number_omits_exponent_and_trailing_zeros(frame):
    df = frame("x double", [100.0], [1e7], [0.125])
    assert df.select(format_plain_number(col("x"))).collect() == [
        ("100",),
        ("10000000",),
        ("0.125",),
    ]


def test_to_sql_literal_escapes_special_characters(spark):
    text = 'it\'s a \\d "x"\n\\'
    assert spark.range(1).selectExpr(to_sql_literal(text)).first() == (text,)


def test_route_and_archive_name_use_wall_clock_time(frame):
    df = frame(
        "moment timestamp_ntz",
        [datetime(2025, 3, 7, 23, 59, 59, 999_999)],
        [datetime(2025, 3, 8)],
        [
            datetime(2025, 3, 9, 2, 30)
        ],  # falls in the daylight saving gap of the session time zone
        [datetime(2025, 3, 10)],
    )
    name = archive_name(lit("a.csv.b.csv"), col("moment"))
    assert df.select(route("moment"), name).collect() == [
        ("table", "a.b_20250307_235959.csv"),
        ("archive", "a.b_20250308_000000.csv"),
        ("archive", "a.b_20250309_023000.csv"),
        ("table", "a.b_20250310_000000.csv"),
    ]
