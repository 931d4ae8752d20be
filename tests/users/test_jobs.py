import re
from collections import Counter

import pytest

from loadwright.operators.profiling import find_frequent_values
from loadwright.plans.users import load, queries, sql
from loadwright.plans.users.crawl import crawl_users
from loadwright.plans.users.fetch import PAGE_KEYS, fetch_pages, find_missing_pages
from loadwright.plans.users.history import update_user_history
from loadwright.plans.users.load import load_users, store_records, upsert_users
from loadwright.plans.users.quality import detect_schema_drift
from loadwright.sources.http import CallPolicy, Service
from loadwright.sources.replay import RecordedService
from loadwright.sources.tables import read_dataset_table
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows
from tests.support import SimulatedCrash
from tests.users.pages import make_page


def test_only_valid_pull_overwrites_table(frame, new_table):
    responses_df = frame(
        "user_responses",
        make_page(1, 1, {"id": 7}, {"age": 30}, {"id": "2"}, {"age": 31}),
        make_page(2, 1, status=500),
        make_page(3, 2, {"id": 1}, {"id": 1}),
        make_page(4, 3, status=503),
        make_page(5, 4),
    )
    users = new_table("users")
    rejects = new_table("rejects")
    expected = [(2, None), (7, None), (8, 30), (9, 31)]

    report = load_users(responses_df, users, rejects, pulls=[1, 2, 3])
    assert [pull.outcome for pull in report.pulls] == ["loaded", "rejected", "no_data"]
    assert (report.published_pull, report.rows_inserted) == (1, 4)
    assert report.preview.select("id", "age").collect() == expected[:3]

    assert load_users(responses_df, users, rejects, pulls=[2, 3]).published_pull is None
    assert_same_rows(users.read().select("id", "age"), expected)
    assert_same_rows(rejects.read().select("response_id"), [(2,), (4,)])

    load_users(responses_df, users, rejects, pulls=[4])
    assert users.read().isEmpty()


def test_interrupted_load_preserves_table_and_can_be_rerun(
    frame, new_table, stop_at_publish
):
    responses_df = frame(
        "user_responses", make_page(1, 1, {"id": 1}), make_page(2, 2, {"id": -5}, {})
    )
    users = new_table("users")
    rejects = new_table("rejects")
    load_users(responses_df, users, rejects, pulls=[1])
    stop_at_publish(users)
    with pytest.raises(SimulatedCrash):
        load_users(responses_df, users, rejects)
    assert_same_rows(users.read().select("id"), [(1,)])
    load_users(responses_df, users, rejects)
    assert_same_rows(users.read().select("id"), [(-5,), (-4,)])


def test_upsert_ignores_duplicate_and_stale_pages(frame, new_table):
    users = new_table("users")
    quarantine = new_table("quarantine")
    newer_df = frame(
        "user_responses", make_page(2, 2, {"id": 1, "age": 31}, {"age": 5})
    )
    older_df = frame("user_responses", make_page(1, 1, {"id": 1, "age": 30}))
    results = [
        upsert_users(responses_df, users, quarantine)
        .select("age", "merge_result")
        .first()
        for responses_df in (newer_df, newer_df, older_df)
    ]
    assert results == [(31, "inserted"), (31, "unchanged"), (31, "unchanged")]
    assert quarantine.read().count() == 1


def test_rerunning_pull_overwrites_only_its_records(frame, new_table):
    table = new_table("records")
    store_records(
        frame("user_responses", *(make_page(i, i, {"id": i}) for i in (1, 2, 3))), table
    )
    rerun_df = frame("user_responses", make_page(4, 2, {"id": 20}), make_page(5, 3))
    assert_same_rows(
        store_records(rerun_df, table).select("pull_id", "id"), [(1, 1), (2, 20)]
    )


def test_history_update_is_incremental_and_idempotent(spark, odd_dir, new_table):
    responses_df = read_dataset_table(spark, odd_dir, "user_responses")
    history = new_table("history")
    for pull_id in (1, 2, 3, 3, 5, 1, 8, 9):
        versions_df = update_user_history(
            responses_df.filter(f"pull_id = {pull_id}"), history
        )
    assert_matches_sql(versions_df, odd_dir, sql.USER_VERSIONS)


def test_history_update_uses_one_shuffle_and_one_sort(
    frame, new_table, write_plans, as_if_huge
):
    history = new_table("history")
    plans = write_plans(history)
    for pull_id in (1, 2):
        update_user_history(
            frame(
                "user_responses", make_page(pull_id, pull_id, {"id": 1, "age": pull_id})
            ),
            history,
        )
    assert [(plan.count("Exchange"), plan.count("Sort [")) for plan in plans] == [
        (1, 1),
        (1, 1),
    ]


@pytest.mark.parametrize("copies", [1, 20], ids=["ordinary", "busy"])
def test_history_keeps_latest_record_per_id_and_pull(
    frame, new_table, touchy_skew, copies
):
    history = new_table("history")
    stale_records = [{"id": 1, "age": 99}] * copies
    responses_df = frame(
        "user_responses",
        make_page(
            1, 1, *stale_records, {"id": 1, "age": 30}, {"id": 2}, *[{"age": 5}] * 9
        ),
        make_page(2, 2, *stale_records, {"id": 2}, {"id": 2}),
        make_page(3, 2, {"id": 1}),
        make_page(4, 3),
        make_page(5, 4, {"id": 1, "age": 99}, status=500),
        make_page(6, 5, {"id": 1, "age": 30}, {"id": 2, "city": ""}),
    )
    for pull_id in (1, 2, 4, 5):
        versions_df = update_user_history(
            responses_df.filter(f"pull_id <= {pull_id}"), history
        )
    assert_same_rows(
        versions_df.select("id", "age", "city", "from_pull", "to_pull"),
        [
            (1, 30, None, 1, 2),
            (1, None, None, 2, 5),
            (1, 30, None, 5, None),
            (2, None, None, 1, 5),
            (2, None, "", 5, None),
        ],
    )


def test_skewed_key_is_partially_aggregated_before_shuffle(
    frame, new_table, write_plans, touchy_skew
):
    history = new_table("history")
    plans = write_plans(history)
    update_user_history(
        frame("user_responses", make_page(1, 1, {"id": 2}, *[{"id": 1}] * 20)), history
    )
    (plan,) = plans
    assert re.search(r"Exchange .*\n.*partial_max", plan)
    assert sum("from_json" in line for line in plan.splitlines()) <= 1


def test_accepted_pulls_are_published_in_order(frame, new_table, monkeypatch):
    responses_df = frame(
        "user_responses",
        make_page(1, 2, {"id": 5}, {}),
        make_page(2, 1, {}),
        make_page(3, 3),
    )
    users, published_pulls = new_table("users"), []
    monkeypatch.setattr(
        users,
        "publish",
        lambda staged: published_pulls.append(users.read(staged).collect()),
    )
    monkeypatch.setattr(load, "log_preview", lambda *_: None)
    load_users(responses_df, users, new_table("rejects"))
    assert [sorted(user.id for user in pull) for pull in published_pulls] == [
        [1],
        [5, 6],
        [],
    ]


def test_failed_page_is_refetched_into_same_table(frame, new_table):
    table = new_table("pages")
    pending_df = frame("user_responses", make_page(1, 1, status=500))
    for run_no, responses_df in enumerate(
        [pending_df, frame("user_responses", make_page(2, 1, {"id": 4}))], start=1
    ):
        fetch_pages(
            pending_df,
            RecordedService(responses_df, PAGE_KEYS),
            table,
            CallPolicy(),
            run_no,
        )
        pending_df = find_missing_pages(table.read())
    assert pending_df.isEmpty()
    assert (
        load_users(table.read(), new_table("users"), new_table("rejects")).rows_inserted
        == 1
    )


def test_crawl_discovers_pages_and_resumes_without_duplicate_requests(
    frame, new_table, stop_at_publish
):
    def fake_send(request):
        return (
            (200, "<html>")
            if request.url.endswith("=2")
            else (200, '{"users": [{}, 1], "total": 5}')
        )

    service, table = Service(), new_table("pages")
    service.send = fake_send
    endpoints_df = frame(
        "pull_id bigint, endpoint string, page_limit int", (1, "users", 2)
    )
    stop_at_publish(table, after=True)
    with pytest.raises(SimulatedCrash):
        crawl_users(endpoints_df, service, 1, table)
    for run_no in (1, 1, 2):
        assert crawl_users(endpoints_df, service, run_no, table).collect() == [
            (1, "users", 1)
        ]
    assert_same_rows(
        table.read().select("run_no", "page_skip", "record_count"),
        [(1, 0, 1), (1, 2, None), (1, 4, 1), (2, 2, None)],
    )


def test_schema_drift_uses_last_value_of_duplicate_json_key(frame):
    body = '{"users": [{"a": {"gone": 1}, "a": "{}", "b": 1e999}]}'
    drift_df = detect_schema_drift(
        frame("user_responses", (*make_page(1, 1)[:-1], body))
    )
    assert_same_rows(
        drift_df.select("json_path", "json_type"), [("a", "string"), ("b", "number")]
    )


def test_finds_all_frequent_groups_with_counts_within_tolerance(spark, data_dir):
    columns = ("city", "university", "company", "email")
    users = sql_rows(data_dir, f"SELECT {', '.join(columns)} FROM stored_users")
    exact_counts = Counter(
        group for user in users for group in zip(columns, user) if group[1] is not None
    )
    results = queries.approx_frequent_groups(spark, data_dir).collect()
    assert {row[:2] for row in results} >= {
        group for group in exact_counts if exact_counts[group] >= len(users) / 100
    }
    for row in results:
        assert exact_counts[row[:2]] >= 0.005 * len(users)
        assert abs(row.user_count - exact_counts[row[:2]]) <= 0.002 * len(users)
        assert row.share == row.user_count / len(users)


def test_finds_frequent_value_when_cardinality_exceeds_sketch_capacity(spark):
    values_df = spark.range(500_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN '' WHEN id % 201 = 0 THEN 'rare' ELSE string(id) END AS v"
    )
    (result,) = find_frequent_values(values_df, ["v"]).collect()
    assert (result.value, result.row_count) == ("", pytest.approx(5_000, abs=500))
