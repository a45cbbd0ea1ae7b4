"""Calling a remote service from tasks, with retries and a journal that survives a stop."""

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs

from langcensus.session import pickle_module_by_value
from langcensus.sources.files import task_file_system

pickle_module_by_value(__name__)

HTTP_OK = 200
ATTEMPT_SCHEMA = "attempt int, http_status int, body string, error string, fetched_at double, answered boolean"

_ATTEMPT_TYPES = (
    pa.int32(),
    pa.int32(),
    pa.string(),
    pa.string(),
    pa.float64(),
    pa.bool_(),
)


@dataclass(frozen=True)
class RetryPolicy:
    """How often a request is tried, and how many seconds pass between tries and between requests.

    By default a throttled request waits 10, 15 and then 20 seconds, and any other error 5.
    """

    attempts: int = 3
    throttle_statuses: tuple[int, ...] = (429, 500)
    throttle_step: float = 5
    error_wait: float = 5
    pause: float = 2
    sleep: Callable[[float], None] = time.sleep

    def throttled_wait(self, attempt):
        """The wait after the given attempt, a number or a column, was throttled."""
        return (attempt + 1) * self.throttle_step


class Lookup(NamedTuple):
    """What the graph service is asked. A service returns an HTTP status and a body, or raises."""

    batch_no: int
    codes: list[str]
    request: str
    attempt: int


class PageRequest(NamedTuple):
    """What the people-group service is asked: a page of ``size`` records of whatever the caller calls a listing."""

    listing: Any
    page: int
    attempt: int
    size: int


class Attempt(NamedTuple):
    """One try. If the call raised, status and body are null and ``error`` names the exception."""

    attempt: int
    http_status: int | None
    body: str | None
    error: str | None
    fetched_at: float
    answered: bool


class RequestJournal:
    """A shared folder with one file for each answered request, holding all its attempts.

    A file is stored as soon as the answer is in, long before its task ends. So neither a repeated
    task nor a restarted job asks the service again for something that it has answered. With
    ``keep_failures``, a request that used up its attempts is not made again either.
    """

    def __init__(
        self,
        folder: str,
        policy: RetryPolicy,
        is_answer: Callable[[object], bool],
        keep_failures: bool = False,
    ):
        self._system, self._folder = task_file_system(folder)
        self._policy = policy
        self._is_answer = is_answer
        self._keep_failures = keep_failures
        self._system.create_dir(self._folder)

    def ask(
        self,
        name: str,
        service: Callable,
        request: Callable[[int], Lookup | PageRequest],
    ) -> list[Attempt]:
        """The stored or new attempts for ``name``; ``request`` builds what to send at each attempt."""
        path = f"{self._folder}/{name}.json"
        if self._system.get_file_info(path).type == fs.FileType.File:
            with self._system.open_input_file(path) as file:
                return [Attempt(**stored) for stored in json.loads(file.read())]
        attempts = self._try(lambda attempt: service(request(attempt)))
        draft = f"{path}.{uuid.uuid4().hex}.unanswered"
        with self._system.open_output_stream(draft) as file:
            file.write(json.dumps([attempt._asdict() for attempt in attempts]).encode())
        if attempts[-1].answered or self._keep_failures:
            self._system.move(draft, path)
        self._policy.sleep(self._policy.pause)
        return attempts

    def _try(self, call: Callable[[int], tuple[int, str]]) -> list[Attempt]:
        policy, attempts = self._policy, []
        for number in range(1, policy.attempts + 1):
            try:
                (status, body), error = call(number), None
            except Exception as failure:
                status, body, error = None, None, type(failure).__name__
            answered = status == HTTP_OK and self._is_answer(load_json(body))
            attempts.append(Attempt(number, status, body, error, time.time(), answered))
            if answered:
                break
            policy.sleep(
                policy.throttled_wait(number)
                if status in policy.throttle_statuses
                else policy.error_wait
            )
        return attempts


def build_attempt_batch(attempts: list[Attempt], **request: object) -> pa.RecordBatch:
    """The attempts as rows of ``ATTEMPT_SCHEMA``, after the columns that describe their request."""
    columns = {
        name: pa.array([value] * len(attempts)) for name, value in request.items()
    }
    for name, kind, values in zip(Attempt._fields, _ATTEMPT_TYPES, zip(*attempts)):
        columns[name] = pa.array(values, kind)
    return pa.RecordBatch.from_pydict(columns)


def load_json(body: str | None) -> object:
    """The value of a well-formed JSON text, with numbers of any length as floats; else None."""

    def refuse(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(body or "", parse_constant=refuse, parse_int=float)
    except (ValueError, RecursionError):
        return None
