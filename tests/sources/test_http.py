"""HTTP source tests. Services and responses are stubbed, so no test opens a network connection."""

import io
import threading
import time
import urllib.error
import urllib.request
from itertools import accumulate

import pytest

from loadwright.sources.http import (
    RequestAttempt,
    CallPolicy,
    Service,
    fetch,
    fetch_and_store,
)
from loadwright.sources.replay import RecordedService
from tests.compare import assert_same_rows
from tests.support import SimulatedCrash


def make_service(send) -> Service:
    service = Service()
    service.send = send
    return service


def make_logging_service(log_path: str) -> Service:
    def send(request):
        with open(log_path, "a") as log_file:
            log_file.write(request.url + "\n")
        return 200, request.url

    return make_service(send)


def make_requests(spark, count: int):
    return spark.range(count).selectExpr("id", "string(id) AS url")


def test_requests_are_retried_and_exhausted_retries_do_not_fail_job(spark):
    def send(request):
        if request.attempt > int(request.url):
            return 200, f"within {request.timeout_s}"
        if request.attempt % 2:
            return 503, "busy"
        raise TimeoutError("too slow")

    policy = CallPolicy(timeout_s=2, retries=3, backoff_s=0)
    responses = fetch(make_requests(spark, 5), make_service(send), policy).orderBy("id")
    assert responses.select("calls", "status", "body", "failure").collect() == [
        *((attempts, 200, "within 2", None) for attempts in (1, 2, 3, 4)),
        (4, None, None, "TimeoutError: too slow"),
    ]


def test_timeout_is_enforced_when_service_ignores_it(spark):
    def send(_):
        time.sleep(5)
        return 200, "late"

    (response,) = fetch(
        make_requests(spark, 1), make_service(send), CallPolicy(timeout_s=0.1)
    ).collect()
    assert response.status is None and response.failure.startswith("TimeoutError")


@pytest.mark.parametrize("linger_s", [0.1, 60])
def test_requests_queued_behind_slow_call_are_all_sent(spark, tmp_path, linger_s):
    log_path = tmp_path / "calls.log"

    def send(request):
        is_first = not log_path.exists()
        with open(log_path, "a") as log_file:
            log_file.write(request.url + "\n")
        time.sleep(3 * is_first)
        return 200, request.url

    policy = CallPolicy(timeout_s=0.5, max_in_flight=1, linger_s=linger_s)
    responses = fetch(make_requests(spark, 5), make_service(send), policy).select(
        "calls", "status"
    )
    assert_same_rows(responses, [(1, None), *[(1, 200)] * 4])
    assert sorted(log_path.read_text().split()) == list("01234")


def test_new_run_refetches_into_same_table(spark, tmp_path, new_table):
    table = new_table("answers")
    log_path = tmp_path / "calls.log"
    for run_no in (1, 1, 2, 2):
        fetch_and_store(
            make_requests(spark, 2),
            ["id"],
            make_logging_service(str(log_path)),
            table,
            run_no=run_no,
        )
    assert sorted(log_path.read_text().split()) == list("0011")
    assert_same_rows(
        table.read().select("run_no", "id"), [(1, 0), (1, 1), (2, 0), (2, 1)]
    )


def test_concurrency_does_not_exceed_max_in_flight(spark):
    def send(_):
        start = time.time()
        time.sleep(0.05)
        return 200, f"{start} {time.time()}"

    responses = fetch(
        make_requests(spark, 60), make_service(send), CallPolicy(max_in_flight=3)
    ).collect()
    events = sorted(
        (float(ts), delta)
        for row in responses
        for ts, delta in zip(row.body.split(), (1, -1))
    )
    assert max(accumulate(delta for _, delta in events)) <= 3


def test_restart_fetches_only_uncommitted_requests(
    spark, tmp_path, new_table, stop_at_publish
):
    table = new_table("answers")
    log_path = tmp_path / "calls.log"
    service = make_logging_service(str(log_path))
    policy = CallPolicy(requests_per_commit=10)
    stop_at_publish(table, after=True)
    with pytest.raises(SimulatedCrash):
        fetch_and_store(make_requests(spark, 30), ["id"], service, table, policy)
    assert 0 < table.read().count() < 30

    for _ in range(2):
        stored_rows = fetch_and_store(
            make_requests(spark, 30), ["id"], service, table, policy
        ).collect()
    assert sorted(map(int, log_path.read_text().split())) == list(range(30))
    assert len({row.response_id for row in stored_rows}) == len(stored_rows) == 30


def test_recorded_responses_are_read_once_across_commit_batches(spark, new_table):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    recorded = spark.range(30).selectExpr(
        "id", "id response_id", "0 fetched_at", "200 status", "string(id) body"
    )
    service = RecordedService(recorded.mapInArrow(count_rows, recorded.schema), ["id"])
    table = new_table("answers")
    stored_df = fetch_and_store(
        make_requests(spark, 30),
        ["id"],
        service,
        table,
        CallPolicy(requests_per_commit=10),
    )
    assert_same_rows(stored_df.select("id", "body"), [(i, str(i)) for i in range(30)])
    assert (len(table.folders()), rows_read.value) == (3, 30)
    assert "context" not in stored_df.columns


def test_fast_calls_reuse_one_thread_with_independent_timeouts(spark):
    def send(_):
        time.sleep(0.1)
        return 200, str(threading.get_native_id())

    rows = fetch(
        make_requests(spark, 20),
        make_service(send),
        CallPolicy(timeout_s=1, max_in_flight=1),
    ).collect()
    assert [row.status for row in rows] == [200] * 20
    assert len({row.body for row in rows}) == 1


def test_late_response_is_not_attributed_to_next_call(spark):
    def send(request):
        time.sleep(1.2 if request.attempt == 1 else 0.4)
        return 200, f"{request.url}/{request.attempt}"

    policy = CallPolicy(
        timeout_s=1, max_in_flight=1, retries=1, backoff_s=0, linger_s=0
    )
    responses = fetch(make_requests(spark, 2), make_service(send), policy)
    assert_same_rows(
        responses.select("id", "calls", "body"), [(0, 2, "0/2"), (1, 2, "1/2")]
    )


class FakeResponse(io.BytesIO):
    status = 200


def test_http_service_sends_get_or_json_post(monkeypatch):
    def urlopen(request, timeout):
        content_type = request.get_header("Content-type")
        return FakeResponse(
            f"{request.get_method()} {content_type} {request.data} {timeout} é".encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert Service.send(RequestAttempt("https://api.test", None, 1, 5)) == (
        200,
        "GET None None 5 é",
    )
    post_response = Service.send(RequestAttempt("https://api.test", "{}", 1, 5))
    assert post_response == (200, "POST application/json b'{}' 5 é")
    with pytest.raises(TimeoutError):
        Service.send(RequestAttempt("https://api.test", None, 1, -1))


def test_http_error_status_is_returned_as_response(monkeypatch):
    def urlopen(request, timeout):
        raise urllib.error.HTTPError(request.full_url, 404, "", {}, io.BytesIO(b"gone"))

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert Service.send(RequestAttempt("https://api.test", None, 1, 5)) == (404, "gone")


def test_file_url_cannot_read_executor_files():
    with pytest.raises(ValueError, match="not an HTTP address"):
        Service.send(RequestAttempt("file:///notes.txt", None, 1, 5))
