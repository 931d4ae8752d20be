"""A small edge-case dataset: nulls, duplicates, ties, spelling variants and malformed text.

All of the data, including the user records and corrupt files, is synthetic.
"""

import json
import random
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadwright.plans.payments.fields import FILE_NAME
from loadwright.plans.users.records import USER_FIELDS, USER_PATHS
from loadwright.sources.tables import SCHEMAS

MONDAY = datetime(2025, 3, 3)

USER_VALUES = {
    "age": [None, 40, 41, -1, 2**40],
    "email": [
        None,
        "",
        " ",
        "a@x.test",
        " A@X.TEST",
        "b@x.test",
        "kim",
        *map(str, range(60)),
    ],
    "username": [None, "", "kim", "KIM ", "lee", *map(str, range(60))],
    "city": [
        None,
        "",
        " ",
        "Ash",
        "Ash",
        "ash",
        "Elm",
        "Oak",
        "Oka",
        "Émile",
        "emile",
        "A",
        "👍sh",
    ],
    "state": [None, "", "North", "north", "South"],
    "state_code": [None, "", "N", "S", "W"],
    "university": [None, "Harvard University", "harvard university", "Other"],
    "company_state": [None, "North", "South"],
    "card_type": [None, "Mastercard", "Mastercard ", "Visa"],
    "currency": [None, "USD", "usd", ""],
    "job_title": [None, 'a "quoted",\nlong\\title'],
}
BAD_RESPONSES = [
    (None, None),
    (None, '{"users": [], "error": false, "data": []}'),
    (500, '{"users": [{"id": 999}], "error": false, "data": ["Nowhere"]}'),
    (200, None),
    (200, ""),
    (200, "<html></html>"),
    (200, "[]"),
    (200, "null"),
    (200, '{"users": [{"id": 1}'),
    (200, '{"users": [], "error": false, "data": []} and more'),
    (200, '{"users": "[]", "error": "false", "data": []}'),
    (200, '{"Users": [], "error": 0, "data": {}}'),
    (200, '{"users": {}, "error": false, "data": "[]"}'),
    (200, '{"users": null, "data": []}'),
]


def write_dataset(output_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    drops = list(_generate_drops())
    source_rows = [_random_application(rng) for _ in range(90)]
    return {
        "stored_users": [
            tuple(_random_user(rng, user_id).values()) for user_id in range(-3, 60)
        ],
        "user_responses": _add_row_numbers(_generate_user_responses(rng)),
        "state_responses": _add_row_numbers(_generate_state_responses(rng)),
        "city_responses": _add_row_numbers(_generate_city_responses(rng)),
        "localities": [
            (1, "Ash", "North", "N", "Aland"),
            (2, "Ash", "South", "S", "Aland"),
            (5, "Elm", "North", "N", "Aland"),
            (6, "Oak", "South", "S", "Aland"),
            (7, "Oak", "West", "W", "Bland"),
            (8, "OAK ", "North", "N", "Aland"),
            (9, "Émile", "West", "W", "Bland"),
            (12, "", "Empty", "", "Bland"),
            (14, "Unvisited", "East", "E", "Bland"),
            (15, "Ash", "North", "N", "Bland"),
            (16, "A", "West", "W", "Aland"),
            (17, "A", "West", "W", "Bland"),
        ],
        "payment_drops": [drop for drop, _ in drops],
        "payment_lines": [
            (3 * index - 40, *line)
            for index, line in enumerate(_generate_lines(rng, drops))
        ],
        "payment_history": 2 * [_random_receipt(rng) for _ in range(10)]
        + [_random_receipt(rng) for _ in range(150)],
        "application_source": source_rows + source_rows[:8],
        "application_target": list(_generate_target_rows(rng, source_rows)),
    }


def make_user_record(**fields) -> dict:
    """Build a nested API user record from flat fields."""
    record: dict = {}
    for name, value in fields.items():
        *parents, key = USER_PATHS[name].split(".")
        node = record
        for parent in parents:
            node = node.setdefault(parent, {})
        node[key] = value
    return record


def _add_row_numbers(rows: Iterable[tuple]) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows, 1)]


def _random_timestamp(rng: random.Random) -> datetime:
    return MONDAY + timedelta(hours=rng.randrange(4))


def _random_user(rng: random.Random, user_id) -> dict:
    user = {
        name: rng.choice(USER_VALUES.get(name, [None, "x"])) for name in USER_FIELDS
    }
    return user | {"id": user_id}


def _generate_user_responses(rng: random.Random) -> Iterator[tuple]:
    ids_by_pull = {
        1: [[1, 2, 3], [4, "5", None]],
        2: [[]],
        3: [[1, 2, "2"], [2, 4, 70]],
        5: [[None, 1, 2.0, "x"], ["-007", 4, None, 70, 2**63], [" 3", 5]],
        8: [[1, 1, 4], [70, 5]],
        9: [],
    }
    overrides = [
        {},
        {},
        {"age": "41", "lastName": 7, "firstName": True},
        {"address": None, "company": {}, "bank": "none", "crypto": [1]},
        {
            "age": 41.5,
            "tags": [{"a": 1}],
            "a.b": 1,
            "a": {"b": 2, "": {"deep": {"er": None}}},
        },
    ]
    for pull_id, pages in ids_by_pull.items():
        for page, ids in enumerate(pages):
            users = [
                make_user_record(
                    **_random_user(random.Random(rng.randrange(2)), user_id)
                )
                | rng.choice(overrides)
                for user_id in ids
            ]
            if page:
                users = [None, 7, *users, '{"id": 8}', [{"id": 9}]]
            envelope = {"total": rng.choice([None, "25", 31, 2.5, -4]), "users": users}
            body = json.dumps(envelope, indent=rng.choice([None, 1]))
            yield pull_id, "https://users.test/a", 10 * page, 10, _random_timestamp(
                rng
            ), 200, body
        for response in BAD_RESPONSES:
            endpoint = rng.choice(["https://users.test/a", "https://users.test/b"])
            yield pull_id, endpoint, rng.choice([0, 20]), rng.choice(
                [0, 10]
            ), _random_timestamp(rng), *response
    for status in (503, None, 500, 429, 200):
        yield 9, "https://users.test/c", 0, 10, MONDAY, status, "{}"


_COUNTRIES = [
    "Aland",
    "Bland",
    "aland",
    "Éire",
    "Zland",
    *(f"Land {index}" for index in range(12)),
]
_STATES = ["North", "South", "West", " ", "", "7"]


def _generate_state_responses(rng: random.Random) -> Iterator[tuple]:
    codes = ["N", "S", "W", "", 1, "N", "S", "W", None]
    for country in _COUNTRIES:
        for _ in range(2):
            names = rng.sample([*_STATES[:5], "North", 7, None], rng.randrange(5))
            states = [{"name": name, "state_code": rng.choice(codes)} for name in names]
            data = rng.choice(
                [*[{"states": states}] * 5, {"states": ["x", *states]}, {"states": 1}]
            )
            body = json.dumps({"error": False, "data": data})
            yield country, _random_timestamp(rng), rng.choice([200, 304]), body
    for response in BAD_RESPONSES:
        yield rng.choice([*_COUNTRIES, "Unanswered"]), _random_timestamp(rng), *response


def _generate_city_responses(rng: random.Random) -> Iterator[tuple]:
    for country in [*_COUNTRIES, "Unlisted"]:
        for state in rng.choices(_STATES, k=9):
            cities = rng.sample(
                ["Ash", "ash", "Elm", "Oak", "", "Émile", 12], rng.randrange(4)
            )
            cities += rng.choice([*[[]] * 10, [None], cities[:1]])
            yield country, state, _random_timestamp(rng), 200, json.dumps(
                {"error": False, "data": cities}
            )
        for response in rng.sample(BAD_RESPONSES, 4):
            yield country, rng.choice(_STATES), _random_timestamp(rng), *response


_HEADER = "payment_id,customer_id,amount,channel,paid_at,note"
_FIELD_VALUES = {
    "payment_id": [
        *map(str, range(1, 60)),
        "",
        "NA",
        '"3"',
        "-0",
        "P4",
        " 5",
        "6.0",
        "9" * 19,
    ],
    "customer_id": ["1", "007", "null", '""'],
    "amount": ["1.50", "-2", '"3,5"', "NaN", "1e3", ".5", "340.00"],
    "channel": ["card", " Card ", "N/A", "👍", "#1"],
    "paid_at": [
        *("2025-03-01 23:59:59", "2025-03-09 02:30:00", "2025-03-02 00:00:00"),
        *("2025-02-30 10:00:00", "2025-03-02", "2025-03-02 24:00:00", ""),
    ],
    "note": [
        '"a ""b"", c"',
        '"two\nlines"',
        '"\n\n""\r\n"',
        "back\\",
        '"\\"',
        '"NULL"',
        " ",
    ],
}


def _generate_drops() -> Iterator[tuple[tuple, list | int]]:
    """Yield each file drop's metadata with either its lines or the number of random records to generate."""
    files = [
        (0.0, FILE_NAME, _HEADER, 9),
        (
            0.5,
            FILE_NAME,
            ' Note ,"PAYMENT_ID",\tAmount ,"Fee, net",AGÊNCIA,a.b,`write`',
            9,
        ),
        (1.0, FILE_NAME, _HEADER, ["1,1", '2,1,5,card,,"never closed', "3,1"]),
        (1.1, FILE_NAME, _HEADER, ["1,2,3,4,5,6,7", "1,1", '4,"x"y', 'a 5" pipe']),
        (2.0, FILE_NAME, "Amount, amount", ["1,2"]),
        (2.1, FILE_NAME, "payment_id,", ["1,2"]),
        (2.2, FILE_NAME, 'payment_id,"note', ["1,2"]),
        (2.3, FILE_NAME, None, ["1,1"]),
        (2.4, FILE_NAME, "", ["1"]),
        (5 - 1e-8, FILE_NAME, _HEADER, 6),
        (5.0, FILE_NAME, _HEADER, 9),
        (5.0, FILE_NAME, "amount,payment_id", 4),
        (5.5, FILE_NAME, "note", ["NA", '" "', "x", '"\r"']),
        (6.1, FILE_NAME, _HEADER, 25),
        (6.2, FILE_NAME, _HEADER, ["70,1", "71,1", "71,1"]),
        (6.3, FILE_NAME, _HEADER, ["71,1", "70,1", "", "71,1"]),
        (6.4, FILE_NAME, _HEADER, ["70,1", "71,1"]),
        (
            9.0,
            FILE_NAME,
            "payment_id,note,amount,paid_at,write",
            ["1,007,5,1,a", "2.5,08,-0,2"],
        ),
        (10.0, FILE_NAME, _HEADER, ["", " \t", None]),
        (11.0, FILE_NAME.upper(), _HEADER, 3),
        (11.5, "../stray*.csv", _HEADER, 3),
    ]
    for index, (day_offset, file_name, header, lines) in enumerate(files):
        yield (
            index * 8 % 23 - 2,
            file_name,
            MONDAY + timedelta(day_offset),
            header,
        ), lines


def _generate_lines(rng: random.Random, drops: list) -> Iterator[tuple]:
    yield 999, "1,1"
    for (drop_id, _, _, header), lines in drops:
        if isinstance(lines, int):
            columns = [name.strip(' \t"').lower() for name in header.split(",")][:6]
            records = (
                [rng.choice(_FIELD_VALUES.get(column, "1a")) for column in columns]
                for _ in range(lines)
            )
            lines = [
                ",".join(fields[: rng.choice([2, 9, 9, 9])]) for fields in records
            ] + [""]
        yield from ((drop_id, line) for line in lines)


def _random_receipt(rng: random.Random) -> tuple:
    return (
        rng.choice([None, *range(40)]),
        rng.choice([None, 1, 1, 2, 3, 500]),
        rng.choice([None, 0.0, -0.0, 0.1, -7.25, 1e9]),
        rng.choice([None, "", "card", " card", "NA"]),
        rng.choice([None, MONDAY, MONDAY - timedelta(microseconds=1)]),
        rng.choice([None, None, "", ' "a",\r\nb\\', "\r"]),
        MONDAY + timedelta(days=rng.choice([-2, -1, 0, 1, 2, 6.1, 30])),
    )


def _random_application(rng: random.Random) -> tuple:
    return (
        rng.choice([None, 7, 7, 7, -101, *rng.sample(range(-5, 250), 12)]),
        rng.choice([None, "M", "F"]),
        rng.choice([None, 0.0, 0.004, 1500.25, 1500.25, 3.0]),
        rng.choice([None, "Basic", "Basic", "Higher"]),
        rng.choice([None, 0, -100, -100, -205, 50]),
        rng.choice([None, 0, 1]),
        rng.choice([None, "", " a ", 'say "hi",\r\nok', "NULL", "\\N"]),
        rng.choice([None, "Cook"]),
        rng.choice([None, 999999, 999999, 999999, 2**53 + 1, 2**53]),
        rng.choice([0, 0, 1]),
    )


def _generate_target_rows(
    rng: random.Random, source_rows: list[tuple]
) -> Iterator[tuple]:
    for key, gender, income, education, days_birth, phone_flag, *rest in source_rows:
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            yield (
                rng.choice([key, key, key, key, None, 0]),
                rng.choice([gender, "Male", "male ", "FEMALE"]),
                income
                and rng.choice(
                    [income, income * 100, income * 100 + 0.05, -income, None]
                ),
                rng.choice([education, education, education, "basic", None]),
                days_birth
                and rng.choice(
                    [
                        days_birth,
                        -days_birth,
                        -days_birth,
                        5 - days_birth,
                        days_birth - 1,
                        0,
                        None,
                    ]
                ),
                rng.choice([None, 1.0, 0.0]) if phone_flag != 1 else 1.0,
                *rng.choice([rest, rest, _random_application(rng)[6:]]),
            )
