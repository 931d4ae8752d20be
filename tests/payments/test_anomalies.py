"""Anomaly detection tests. The history and files are synthetic, and most files contain injected anomalies."""

import random
from datetime import timedelta

from loadwright.plans.payments.anomalies import score_files
from loadwright.plans.payments.drops import RecordedDrops
from loadwright.plans.payments.fields import FILE_NAME, PAYMENT_FIELDS
from loadwright.plans.payments.queries import learn_payment_file_anomalies
from loadwright.plans.payments.sql import WITH_DROPS
from tests.compare import sql_rows
from tests.odd_data import MONDAY


def normal_day(rng: random.Random, day: int) -> list[dict]:
    volume = round(rng.gauss(300 if day % 7 < 5 else 100, 8))
    return [
        {
            "payment_id": rng.randrange(10**9),
            "customer_id": rng.randrange(500),
            "amount": round(rng.lognormvariate(4, 1), 2),
            "channel": rng.choice(["card", "card", "transfer"]),
            "paid_at": MONDAY + timedelta(days=day),
            "note": rng.choice([None, None, "x"]),
        }
        for _ in range(volume)
    ]


def test_flags_only_anomalous_files_with_expected_reasons(frame, new_table):
    rng = random.Random(0)
    history = [
        (*row.values(), row["paid_at"])
        for day in range(42)
        for row in normal_day(rng, day)
    ]
    files = {day: (normal_day(rng, day), []) for day in range(42, 56)}
    files |= {
        56: (normal_day(rng, 56)[:100], ["low volume"]),
        57: (
            [row | {"amount": row["amount"] * 100} for row in normal_day(rng, 57)],
            ["high amounts"],
        ),
        58: (
            [row | {"channel": "card"} for row in normal_day(rng, 58)],
            ["high share of channel card", "low share of channel transfer"],
        ),
        59: (
            [row | {"customer_id": "C1"} for row in normal_day(rng, 59)],
            ["high share of null customer_id"],
        ),
        60: ([], ["empty"]),
        61: (normal_day(rng, 0), ["high volume"]),
        62: ([{"payment_id": '"'}], ["unreadable"]),
    }
    drops = [
        (day, FILE_NAME, MONDAY + timedelta(day + 1), ",".join(PAYMENT_FIELDS))
        for day in files
    ]
    lines = [
        (
            1_000 * day + i,
            day,
            ",".join("" if v is None else str(v) for v in row.values()),
        )
        for day, (rows, _) in files.items()
        for i, row in enumerate(rows)
    ]
    recorded_drops = RecordedDrops(
        frame("payment_drops", *drops), frame("payment_lines", *lines)
    )
    scores_df = score_files(
        frame("payment_history", *history), recorded_drops, new_table("baseline")
    )
    actual = {row.drop_id: (row.is_unusual, row.reasons) for row in scores_df.collect()}
    assert actual == {
        day: (bool(reasons), reasons) for day, (_, reasons) in files.items()
    }


def test_flags_shift_between_two_rarest_of_twelve_channels(frame, new_table):
    baseline_channels = [f"c{i:02}" for i in range(12) for _ in range(60 - i)]
    days = [MONDAY + timedelta(day) for day in range(7)]
    history = [
        (None, None, None, channel, None, None, day)
        for day in days
        for channel in baseline_channels
    ]
    lines = [
        (i, 1, channel.replace("c10", "c11"))
        for i, channel in enumerate(baseline_channels)
    ]
    drops = frame("payment_drops", (1, FILE_NAME, MONDAY + timedelta(8), "channel"))
    recorded_drops = RecordedDrops(drops, frame("payment_lines", *lines))
    (score,) = score_files(
        frame("payment_history", *history), recorded_drops, new_table("baseline")
    ).collect()
    assert score.reasons == ["high share of channel c11", "low share of channel c10"]


def test_each_expected_file_is_scored_once(spark, data_dir):
    scores = learn_payment_file_anomalies(spark, data_dir).collect()
    actual = sorted((row.drop_id, row.reasons != ["unreadable"]) for row in scores)
    assert actual == sorted(
        sql_rows(data_dir, f"{WITH_DROPS} SELECT drop_id, is_sound FROM files")
    )
