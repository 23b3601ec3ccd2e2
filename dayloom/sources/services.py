"""Call rate-limited web services from the executors.

A *service* is a function that takes a request (one row as a mapping) and yields the responses to
successive attempts. It is lazy: a call is made only when the next response is consumed.
"""

from __future__ import annotations

import itertools
import json
import time
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame

from dayloom.sources.documents import expand_rows
from dayloom.sources.pages import MAX_LINKED_PAGES, PAGE_SIZE, SYNC_KEY

OK = HTTPStatus.OK.value
TOKEN_EXPIRED = HTTPStatus.UNAUTHORIZED.value
NOT_FOUND = HTTPStatus.NOT_FOUND.value
RATE_LIMITED = HTTPStatus.TOO_MANY_REQUESTS.value
UNREACHABLE = HTTPStatus.SERVICE_UNAVAILABLE.value

_BODIES_PER_BATCH = 1_000


class ServiceResponse(NamedTuple):
    """The HTTP status and body returned by one call."""

    status: int
    body: str | None = None


Service = Callable[[Mapping[str, Any]], Iterable[ServiceResponse]]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry and throttling settings, with ``wait(seconds)`` and ``refresh_token(subject_id)`` hooks.

    Every call is followed by a pause of ``pause_seconds``. With n concurrent tasks, this limits the
    job to ``n / pause_seconds`` calls per second.
    """

    wait: Callable[[float], object] = time.sleep
    refresh_token: Callable[[int], object] = lambda subject_id: None
    rate_limit_seconds: int = 900
    pause_seconds: float = 0

    def answers(
        self, service: Service, request: Mapping[str, Any]
    ) -> Iterator[ServiceResponse]:
        """Yield responses, retrying on rate limits and expired tokens until attempts run out."""
        for response in service(request):
            yield response
            if self.pause_seconds:
                self.wait(self.pause_seconds)
            if response.status == RATE_LIMITED:
                self.wait(self.rate_limit_seconds)
            elif response.status == TOKEN_EXPIRED:
                self.refresh_token(request["subject_id"])
            else:
                return


@dataclass(frozen=True)
class HttpService:
    """A service that GETs ``url_for(request)`` with the bearer token ``token_for(subject_id)``.

    It stops after ``max_calls`` rejected attempts, leaving the request for the next run.
    """

    url_for: Callable[[Mapping[str, Any]], str]
    token_for: Callable[[int], str]
    max_calls: int = 10
    timeout_seconds: float = 10
    opener: Callable = urlopen

    def __call__(self, request: Mapping[str, Any]) -> Iterator[ServiceResponse]:
        for _ in range(self.max_calls):
            headers = {
                "Authorization": f"Bearer {self.token_for(request['subject_id'])}"
            }
            yield self._get(Request(self.url_for(request), headers=headers))

    def _get(self, http_request: Request) -> ServiceResponse:
        try:
            with self.opener(http_request, timeout=self.timeout_seconds) as response:
                return ServiceResponse(
                    response.status, response.read().decode(errors="replace")
                )
        except HTTPError as error:
            return ServiceResponse(error.code, error.read().decode(errors="replace"))
        except OSError:
            return ServiceResponse(UNREACHABLE)


def fetch_each(
    requests: DataFrame,
    passthrough_columns: list[str],
    service: Service,
    policy: RetryPolicy,
) -> DataFrame:
    """Call the service for every row. A failed request does not affect other rows.

    Returns ``passthrough_columns``, the number of ``calls``, the ``wait_seconds`` spent on rate
    limits, and the ``last_status`` and ``body``. Calls within a partition are sequential, so the
    number of partitions determines the concurrency.
    """

    def fetch(request: Mapping[str, Any]) -> list[tuple]:
        calls = 0
        wait_seconds = 0
        last_response = (None, None)
        for last_response in policy.answers(service, request):
            calls += 1
            wait_seconds += policy.rate_limit_seconds * (
                last_response.status == RATE_LIMITED
            )
        return [(calls, wait_seconds, *last_response)]

    schema = "calls int, wait_seconds int, last_status int, body string"
    return expand_rows(requests, fetch, schema, passthrough_columns, _BODIES_PER_BATCH)


def paginate_feeds(
    syncs: DataFrame,
    numbered_feeds: Collection[str],
    service: Service,
    policy: RetryPolicy,
) -> DataFrame:
    """Paginate each sync's feed from its first page, returning one row per response.

    A request is the sync's row plus a ``page_no`` and a ``page_token``. ``numbered_feeds`` end at
    the first partial page, and other feeds when there is no next page token. Pagination also stops
    at a page with no usable response.
    """

    def fetch_pages(sync: Mapping[str, Any]) -> Iterator[tuple]:
        token = None
        for page_no in itertools.count(1):
            page = None
            request = {**sync, "page_no": page_no, "page_token": token}
            for attempt, response in enumerate(policy.answers(service, request), 1):
                yield page_no, attempt, token, response.status, datetime.now(
                    UTC
                ), response.body
                page = _page_of(response)
            if sync["feed"] in numbered_feeds:
                has_next_page = isinstance(page, list) and len(page) >= PAGE_SIZE
            else:
                token = (
                    str(page.get("nextPageToken") or "")
                    if isinstance(page, dict)
                    else ""
                )
                has_next_page = token and page_no < MAX_LINKED_PAGES
            if not has_next_page:
                return

    schema = (
        "page_no int, attempt int, page_token string, http_status int, fetched_at timestamp,"
        " body string"
    )
    return expand_rows(syncs, fetch_pages, schema, SYNC_KEY, _BODIES_PER_BATCH)


def _page_of(response: ServiceResponse) -> Any:
    try:
        return (
            json.loads(response.body)
            if response.status == OK and response.body
            else None
        )
    except ValueError:
        return None
