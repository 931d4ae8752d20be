"""Send one HTTP request per DataFrame row from the executors and store the responses."""

import math
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Generator, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import ExitStack, closing
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import repeat
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadwright.sinks.tables import Table
from loadwright.workspace import (
    intermediates_scope,
    materialize_sized,
    get_shuffle_partitions,
)

_RESPONSE_SCHEMA = (
    "calls int, fetched_at timestamp_ntz, status int, body string, failure string"
)
# Response bodies are large, so limit how many a task buffers per thread.
_RESPONSES_PER_THREAD = 16


class RequestAttempt(NamedTuple):
    """A single attempt at a request. ``attempt`` is 1-based, and ``context`` is set by ``prepare``."""

    url: str
    json_body: str | None
    attempt: int
    timeout_s: float
    context: Any = None


class Service:
    """Default HTTP transport. Sends a POST if the request has a body, otherwise a GET.

    Subclass it to add authentication or to serve responses from another source.
    """

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Hook for joining a ``context`` column to the requests before they are sent.

        ``fetch_and_store`` calls this once per run, and may materialize the result in the scratch
        folder until the run ends.
        """
        return requests

    @staticmethod
    def send(call: RequestAttempt) -> tuple[int, str | None]:
        """Send the request and return its status and body, or raise on timeout. Runs on an executor."""
        if not call.url.startswith(("http://", "https://")):
            raise ValueError(f"not an HTTP address: {call.url}")
        deadline = time.monotonic() + call.timeout_s
        request = urllib.request.Request(
            call.url, headers={"Accept": "application/json"}
        )
        if call.json_body is not None:
            request.data = call.json_body.encode()
            request.add_header("Content-Type", "application/json")
        try:
            response = urllib.request.urlopen(request, timeout=call.timeout_s)
        except urllib.error.HTTPError as error_response:
            response = error_response
        with response:
            body = bytearray()
            # The socket timeout resets on every byte received, so a slow body needs an overall deadline.
            while chunk := response.read1(1 << 16):
                if time.monotonic() > deadline:
                    raise TimeoutError(f"no complete answer within {call.timeout_s} s")
                body += chunk
            return response.status, body.decode(errors="replace")


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, timeout and retry settings. ``max_in_flight`` is a cluster-wide limit.

    A request is retried up to ``retries`` times until it returns status 200, with exponential backoff
    starting at ``backoff_s``. A call that exceeds ``timeout_s`` is treated as failed, but still counts
    as in flight for up to ``linger_s`` longer.
    """

    timeout_s: float = 30.0
    max_in_flight: int = 32
    retries: int = 0
    backoff_s: float = 1.0
    requests_per_commit: int = 100_000
    linger_s: float = 60.0


def fetch(
    requests: DataFrame, service: Service, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Send a request for each row's ``url`` and optional ``json_body``, and add the last attempt's response.

    The new columns are ``calls``, ``fetched_at`` (UTC), ``status``, ``body`` and ``failure``. A
    call that raises or times out has a null status and never fails the job. Every action on the
    result resends the requests, so write it only once, as ``fetch_and_store`` does.
    """
    return _send_prepared(
        service.prepare(requests), requests.schema, service.send, policy
    )


def fetch_and_store(
    requests: DataFrame,
    keys: Sequence[str],
    service: Service,
    table: Table,
    policy: CallPolicy = CallPolicy(),
    run_no: int = 1,
    annotate: Callable[[DataFrame], DataFrame] = lambda responses: responses,
) -> DataFrame:
    """Fetch the requests whose ``keys`` are not yet stored for this run, and return all the run's responses.

    A new ``run_no`` refetches everything; reusing one resumes that run. Each response gets a
    ``response_id`` greater than all existing ones, plus the columns that ``annotate`` adds. Responses
    are committed in batches, so a restart repeats at most one batch. A retried task may repeat calls,
    but its responses are stored exactly once.
    """
    is_current_run = col("run_no") == run_no
    next_id = monotonically_increasing_id() + 1
    if table.exists():
        existing = table.read()
        requests = requests.join(
            existing.where(is_current_run), list(keys), "left_anti"
        ).select(*requests.columns)
        next_id += existing.agg(coalesce(F.max("response_id"), lit(0))).scalar()
    with intermediates_scope(table.spark):
        pending = materialize_sized(
            requests.withColumns({"run_no": lit(run_no), "response_id": next_id})
        )
        for batch in _prepare_batches(
            pending, service, policy.requests_per_commit, 0 if table.exists() else 1
        ):
            table.append(
                annotate(_send_prepared(batch, pending.schema, service.send, policy))
            )
    return table.read().where(is_current_run)


def _prepare_batches(
    pending: DataFrame, service: Service, batch_size: int, min_batches: int
) -> list[DataFrame]:
    """Prepare the requests and split them into batches of about ``batch_size`` rows.

    Each batch reads only its own partition. All requests are prepared in one pass, because
    ``prepare`` may join a table whose size grows with the number of batches.
    """
    num_batches = max(math.ceil(pending.count() / batch_size), min_batches)
    prepared = service.prepare(pending)
    if num_batches <= 1:
        return [prepared] * num_batches
    bucket = pmod(xxhash64("response_id"), lit(num_batches))
    partitioned = materialize_sized(
        prepared.withColumn("wave", bucket).hint("rebalance", "wave"),
        partition_by=["wave"],
    )
    return [
        partitioned.where(col("wave") == batch_no).drop("wave")
        for batch_no in range(num_batches)
    ]


def _send_prepared(
    prepared: DataFrame, request_schema: StructType, send: Callable, policy: CallPolicy
) -> DataFrame:
    """Send the prepared requests and return the original request columns plus the response columns."""
    num_tasks = min(policy.max_in_flight, get_shuffle_partitions(prepared))
    threads_per_task = policy.max_in_flight // num_tasks
    schema = StructType([*request_schema, *StructType.fromDDL(_RESPONSE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = threads_per_task * _RESPONSES_PER_THREAD
        with ExitStack() as stack, ThreadPoolExecutor(threads_per_task) as pool:
            workers = [
                stack.enter_context(closing(_RequestWorker(send, policy)))
                for _ in range(threads_per_task)
            ]
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_size):
                    rows = batch.slice(start, chunk_size).to_pylist()
                    list(pool.map(_RequestWorker.answer, workers, repeat(iter(rows))))
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return prepared.repartition(num_tasks, *request_schema.names).mapInArrow(
        fetch_partition, schema
    )


class _RequestWorker:
    """Sends requests one at a time and enforces a timeout on each call.

    Starting or waking a thread costs more than a fast call, so one thread sends calls back to back and
    is replaced only after a timeout. The timeout clock runs only while a call is actually in progress.
    """

    def __init__(self, send: Callable, policy: CallPolicy):
        self._send = send
        self._policy = policy
        self._lock = threading.Lock()
        self._caller = ThreadPoolExecutor(1)
        self._deadline = math.inf
        self._given_up: Future | None = None

    def answer(self, requests: Iterator[dict]) -> None:
        """Send requests from the iterator and add their responses in place. Workers may share the iterator."""
        attempts = _generate_attempts(requests, self._policy)
        outcome = None
        while True:
            future = self._caller.submit(
                self._call_in_turn, self._caller, attempts, outcome
            )
            if self._ends_in_time(future):
                return future.result()
            self._given_up, outcome = future, _failure_outcome(TimeoutError())

    def close(self) -> None:
        self._caller.shutdown(wait=False)

    def _call_in_turn(
        self, executor: ThreadPoolExecutor, attempts: Generator, outcome: tuple | None
    ) -> None:
        while call := attempts.send(outcome):
            if self._given_up:
                wait([self._given_up], self._policy.linger_s)
            self._given_up, self._deadline = None, time.monotonic() + call.timeout_s
            try:
                status, body = self._send(call)
                outcome = status, body, None
            except Exception as error:
                outcome = _failure_outcome(error)
            with self._lock:
                if executor is not self._caller:
                    return
                self._deadline = math.inf

    def _ends_in_time(self, future: Future) -> bool:
        """Wait for ``future`` to finish. As soon as a call times out, replace the thread and return False."""
        while wait(
            [future], min(self._deadline - time.monotonic(), self._policy.timeout_s)
        ).not_done:
            with self._lock:
                if self._deadline <= time.monotonic():
                    self.close()
                    self._caller, self._deadline = ThreadPoolExecutor(1), math.inf
                    return False
        return True


def _generate_attempts(
    requests: Iterator[dict], policy: CallPolicy
) -> Generator[RequestAttempt | None, tuple, None]:
    """Yield each attempt, then None when done. Each request is updated with the last outcome sent back for it."""
    for request in requests:
        url, json_body, context = map(request.get, ("url", "json_body", "context"))
        for attempt in range(1, policy.retries + 2):
            if attempt > 1:
                time.sleep(policy.backoff_s * 2 ** (attempt - 2))
            status, body, failure = yield RequestAttempt(
                url, json_body, attempt, policy.timeout_s, context
            )
            if status == 200:
                break
        now = datetime.now(UTC).replace(tzinfo=None)
        request.update(
            calls=attempt, fetched_at=now, status=status, body=body, failure=failure
        )
    yield None


def _failure_outcome(error: Exception) -> tuple[None, None, str]:
    return None, None, f"{type(error).__name__}: {error}"
