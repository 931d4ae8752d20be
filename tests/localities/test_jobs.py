import json

import pytest
from pyspark.sql.functions import expr, lit

from loadwright.plans.localities import load, queries, sql
from loadwright.plans.localities.consistency import repair_states
from loadwright.plans.localities.fetch import Endpoint, fetch_places
from loadwright.plans.localities.load import load_localities, merge_localities
from loadwright.plans.localities.state_model import predict_states
from loadwright.sources.http import Service
from loadwright.workspace import materialize, materialize_sized
from tests.compare import assert_same_rows, sql_rows
from tests.odd_data import MONDAY
from tests.support import SimulatedCrash

# Baseline: the employer's state if it is a candidate, else the city's most frequent state in the other folds.
HEURISTIC_SQL = """
WITH options AS (
    SELECT city, state_code, min(state) AS state FROM localities GROUP BY city, state_code
    QUALIFY count(*) OVER (PARTITION BY city) > 1
),
ranked AS (
    SELECT u.id, u.state_code AS own, o.state_code,
           (o.state = u.company_state) IS TRUE AS is_employers,
           (SELECT count(*) FROM stored_users v WHERE v.city = u.city
            AND v.state_code = o.state_code AND (v.id - u.id) % 5 <> 0) AS neighbours
    FROM stored_users u JOIN options o USING (city)
)
SELECT id, list(state_code), any_value(own) FILTER (own = state_code),
       first(state_code ORDER BY is_employers DESC, neighbours DESC, state_code)
FROM ranked GROUP BY id
"""


def make_single_state_responses(frame, **cities_by_country: list):
    """Build mock state and city responses in which each country has a single state, North."""
    states_body = json.dumps(
        {"error": False, "data": {"states": [{"name": "North", "state_code": "N"}]}}
    )
    state_rows, city_rows = [], []
    for response_id, (country, cities) in enumerate(cities_by_country.items()):
        state_rows.append((response_id, country, MONDAY, 200, states_body))
        cities_body = json.dumps({"error": False, "data": cities})
        city_rows.append((response_id, country, "North", MONDAY, 200, cities_body))
    return frame("state_responses", *state_rows), frame("city_responses", *city_rows)


def test_rejected_or_empty_country_keeps_existing_rows(
    frame, new_table, stop_at_publish
):
    table = new_table("localities")
    rejects = new_table("rejects")
    load_localities(
        *make_single_state_responses(frame, **dict.fromkeys("ABCDE", ["Old"])),
        table,
        rejects
    )
    new_responses = make_single_state_responses(
        frame, A=["Z", "Y"], B=["Twice", "Twice"], C=[], D=None
    )

    stop_at_publish(table)
    with pytest.raises(SimulatedCrash):
        load_localities(*new_responses, table, rejects)
    assert table.read().filter("city = 'Old'").count() == 5

    report = load_localities(*new_responses, table, rejects)
    expected = [
        ("A", 1, "Z"),
        ("A", 2, "Y"),
        *((country, 1, "Old") for country in "BCDE"),
    ]
    assert_same_rows(table.read().select("country", "id", "city"), expected)
    assert report.preview.select("country", "id", "city").collect() == expected[:5]
    assert (report.rows_inserted, report.rejected_countries.collect()) == (2, [("B",)])
    assert rejects.read().select("feed", "reason").collect() == [("cities", "no_data")]


def test_reloading_one_country_rewrites_only_its_bucket(frame, new_table):
    table = new_table("localities")
    rejects = new_table("rejects")
    load_localities(
        *make_single_state_responses(frame, **dict.fromkeys("ABCDEFGH", ["Old"])),
        table,
        rejects
    )
    folders_before = set(table.folders())
    load_localities(*make_single_state_responses(frame, A=["New"]), table, rejects)
    assert len(folders_before - set(table.folders())) == 1 < len(folders_before)
    assert_same_rows(
        table.read().select("country", "city"),
        [("A", "New"), *zip("BCDEFGH", ["Old"] * 7)],
    )


def test_merge_is_idempotent(spark, odd_dir, new_table):
    table = new_table("localities")
    quarantine = new_table("quarantine")
    first_df, second_df = (
        merge_localities(
            *queries.read_place_responses(spark, odd_dir), table, quarantine
        )
        for _ in range(2)
    )
    assert_same_rows(second_df, first_df.withColumn("merge_result", lit("matched")))
    assert first_df.count() + quarantine.read().count() == len(
        sql_rows(odd_dir, sql.CITY_ROWS)
    )
    assert {row.reason for row in quarantine.read().collect()} == {
        "null_key",
        "repeated",
    }


def test_merge_quarantines_rows_without_broadcasting_merged_cities(
    frame, new_table, monkeypatch, capsys
):
    quarantine = new_table("quarantine")
    original_replace = quarantine.replace

    def explain_and_replace(df):
        df.explain()
        original_replace(df)

    monkeypatch.setattr(quarantine, "replace", explain_and_replace)
    responses = map(
        materialize_sized,
        make_single_state_responses(frame, A=["Twice", None, "Once", "Twice"]),
    )
    merge_localities(*responses, new_table("localities"), quarantine)
    assert "Broadcast" not in capsys.readouterr().out
    assert_same_rows(
        quarantine.read().select("city_pos", "reason"),
        [(2, "null_key"), (4, "repeated")],
    )


def test_merge_quarantines_rows_without_extra_join(
    frame, new_table, write_plans, as_if_huge
):
    quarantine = new_table("quarantine")
    plans = write_plans(quarantine)
    merge_localities(
        *make_single_state_responses(frame, A=["Twice", None, "Once", "Twice"]),
        new_table("localities"),
        quarantine
    )
    (plan,) = plans
    assert [plan.count(operator) for operator in ("Exchange", "Join")] == [1, 0]


@pytest.mark.parametrize("copies", [2, 9], ids=["ordinary", "busy"])
def test_merge_keeps_invalid_existing_rows_and_quarantines_each_duplicate_once(
    frame, new_table, touchy_skew, copies
):
    table = new_table("localities")
    quarantine = new_table("quarantine")
    existing_rows = [(3, "Ash"), (3, "Ash"), (4, "Ash"), (5, None), (6, "Gone")]
    table.replace(
        frame("localities", *((*row, "Old", "N", "A") for row in existing_rows))
    )
    cities = [None] * copies + ["Elm", "Ash"] * copies + [""]

    merged_df = merge_localities(
        *make_single_state_responses(frame, A=cities, B=[], C=["Ash"]),
        table,
        quarantine
    )
    assert_same_rows(
        merged_df.select("id", "city", "state", "merge_result"),
        [
            *((*row, "North", "matched") for row in existing_rows[:3]),
            *((*row, "Old", "unseen") for row in existing_rows[3:]),
            *((*row, "North", "inserted") for row in [(7, "Elm"), (8, ""), (9, "Ash")]),
        ],
    )
    assert_same_rows(
        quarantine.read(),
        [
            (
                "A",
                1,
                index + 1,
                "North",
                "N",
                city,
                "null_key" if city is None else "repeated",
            )
            for index, city in enumerate(cities)
            if city is None or city in cities[:index]
        ],
    )


def test_merge_excludes_nulls_and_hot_key_duplicates_from_shuffle(
    frame, new_table, monkeypatch, touchy_skew
):
    row_counts = []

    def count_and_materialize(df):
        row_counts.append(df.count())
        return materialize(df)

    monkeypatch.setattr(load, "materialize", count_and_materialize)
    quarantine = new_table("quarantine")
    merge_localities(
        *make_single_state_responses(frame, A=["Ash", None] * 50 + ["Elm"]),
        new_table("localities"),
        quarantine
    )
    assert (max(row_counts), quarantine.read().count()) == (2, 99)


def test_state_repair_is_idempotent(spark, odd_dir, new_table):
    users_df, localities_df = queries.read_users_and_localities(spark, odd_dir)
    corrected_table = new_table("corrected")
    review_table = new_table("review")
    first_df = repair_states(users_df, localities_df, corrected_table, review_table)
    second_df = repair_states(first_df, localities_df, corrected_table, review_table)
    assert second_df.columns == [*users_df.columns, "verdict"]
    assert_same_rows(second_df.drop("verdict"), first_df.drop("verdict"))
    assert {row.verdict for row in review_table.read().collect()} == {
        "ambiguous",
        "unknown",
    }


def test_fetch_places_sends_json_requests_and_lands_loadable_responses(
    frame, new_table
):
    def fake_send(request):
        payload = json.loads(request.json_body)
        if payload["country"] == "Down":
            raise ConnectionError
        states = {
            "states": [{"name": name, "state_code": "N"} for name in ('O"ne', "")]
        }
        return 200, json.dumps(
            {
                "error": False,
                "data": [payload["state"]] if "state" in payload else states,
            }
        )

    service = Service()
    service.send = fake_send
    states_endpoint, cities_endpoint = (
        Endpoint(name, service, new_table(name)) for name in ("states", "cities")
    )
    for _ in range(2):
        calls_df = fetch_places(
            frame("country string", ["Éire"], ["Éire"], ["Down"]),
            states_endpoint,
            cities_endpoint,
        )
    assert_same_rows(
        calls_df,
        [
            ("Éire", None, 200, True, 2),
            ("Éire", 'O"ne', 200, True, 1),
            ("Down", None, None, False, None),
        ],
    )
    responses = states_endpoint.table.read(), cities_endpoint.table.read()
    assert (
        load_localities(
            *responses, new_table("localities"), new_table("rejects")
        ).rows_inserted
        == 1
    )


def test_predicted_states_are_candidates_and_match_baseline_accuracy(spark, data_dir):
    predictions = {
        row.id: row
        for row in queries.learn_state_for_ambiguous_city(spark, data_dir).collect()
    }
    baseline_rows = sql_rows(data_dir, HEURISTIC_SQL)
    assert len(predictions) == len(baseline_rows)
    accuracy_deltas = []
    for user_id, candidates, label, baseline_code in baseline_rows:
        assert predictions[user_id].known_code == label
        assert predictions[user_id].predicted_code in candidates
        if label is not None:
            accuracy_deltas.append(
                (predictions[user_id].predicted_code == label)
                - (baseline_code == label)
            )
    assert (
        len(accuracy_deltas) < 500
        or sum(accuracy_deltas) / len(accuracy_deltas) >= -0.02
    )


def test_predictions_have_no_label_leakage_from_own_fold(spark, small_dir, new_table):
    users_df, localities_df = queries.read_users_and_localities(spark, small_dir)
    unlabelled_df = users_df.withColumn(
        "state_code", expr("if(id % 5 = 2, NULL, state_code)")
    )
    with_labels_df, without_labels_df = (
        predict_states(df, localities_df, new_table("models"))
        .filter("id % 5 = 2")
        .drop("known_code")
        for df in (users_df, unlabelled_df)
    )
    assert_same_rows(without_labels_df, with_labels_df)
