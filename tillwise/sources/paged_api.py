"""Reading the point-of-sale API page by page, on executors.

The extraction plan (one row per active branch and entity, from
:func:`tillwise.plans.registry.extraction_status`) is spread over a capped
number of partitions, and each task pulls its pairs with ``mapInPandas``,
yielding one landed-page row per response plus a ``done`` or ``failed``
marker per pull: the same rows the landing table holds, so every later step
is the batch or streaming ingest.

Protocol: ``GET {base}/v1alpha1/{entity}`` with a bearer token,
``page[size]`` and ``page[number]`` from 1; optional ``filter[createdAt]``
and ``fields[<group>]``. A short or empty page ends the pull; a full page is
followed by a pause. Statuses 429, 500, 502, 503 and 504 are retried with a
delay doubling from 5 s up to 300 s; other HTTP errors fail the pull at once;
network errors are retried at the current delay. A page gets 15 attempts.

Tokens come from the caller through ``token_for`` and never enter rows,
plans or logs. The number of partitions bounds the number of concurrent
requests, which keeps the job near the source's rate limit.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import ship_package
from tillwise.sources.tables import API_PAGES_SCHEMA

RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})


@dataclass(frozen=True)
class RetryPolicy:
    attempts: int = 15
    first_delay: float = 5.0
    max_delay: float = 300.0
    pause_after_full_page: float = 1.0
    timeout: float = 60.0


class HttpError(Exception):
    def __init__(self, status: int, text: str):
        super().__init__(f"HTTP {status}: {text}")
        self.status = status


# fetch(url, params, headers, timeout) -> response body text; raises
# HttpError for an HTTP error status, any other exception for network errors.
Fetch = Callable[[str, dict, dict, float], str]


def http_fetch(url: str, params: dict, headers: dict, timeout: float) -> str:
    """GET with the standard library."""
    query = urllib.parse.urlencode(params)
    request = urllib.request.Request(f"{url}?{query}", headers=headers, method="GET")
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        raise HttpError(err.code, err.read().decode("utf-8", "replace")) from None


def fetch_page(
    fetch: Fetch,
    url: str,
    params: dict,
    headers: dict,
    policy: RetryPolicy,
    sleep: Callable[[float], None],
) -> str:
    """One page with the retry policy; raises the last error when it gives up."""
    delay = policy.first_delay
    last: Exception | None = None
    for attempt in range(policy.attempts):
        try:
            return fetch(url, params, headers, policy.timeout)
        except HttpError as err:
            if err.status not in RETRY_STATUSES:
                raise
            last = err
            if attempt + 1 < policy.attempts:
                sleep(delay)
                delay = min(delay * 2, policy.max_delay)
        except Exception as err:  # network errors: retry at the same delay
            last = err
            if attempt + 1 < policy.attempts:
                sleep(delay)
    assert last is not None
    raise last


def pull_pages(
    fetch: Fetch,
    base_url: str,
    token: str,
    pair: dict,
    extracted_at: _dt.datetime,
    policy: RetryPolicy,
    sleep: Callable[[float], None],
    start_page: int = 1,
    max_pages: int = -1,
) -> Iterator[tuple]:
    """Landed-page rows of one (branch, entity) pull, ending with a marker."""
    size = int(pair["page_size"] or 500)
    params = {"page[size]": size}
    if pair.get("created_filter"):
        params["filter[createdAt]"] = pair["created_filter"]
    if pair.get("fields_param") and pair.get("field_group"):
        params[f"fields[{pair['field_group']}]"] = pair["fields_param"]
    headers = {"Authorization": f"Bearer {token}", "Accept": "application/json"}
    url = f"{base_url.rstrip('/')}/v1alpha1/{pair['entity']}"
    key = (pair["tenant"], pair["branch_id"], pair["entity"], extracted_at)
    page = start_page
    while max_pages == -1 or page < start_page + max_pages:
        try:
            body = fetch_page(fetch, url, {**params, "page[number]": page}, headers, policy, sleep)
        except Exception as err:
            yield (*key, page, "failed", str(err))
            return
        yield (*key, page, "page", body)
        try:
            count = len(json.loads(body).get("data") or [])
        except (ValueError, AttributeError):
            count = 0
        if count < size:
            break
        sleep(policy.pause_after_full_page)
        page += 1
    yield (*key, page, "done", None)


_COLUMNS = [f.name for f in API_PAGES_SCHEMA.fields]

# Landed pages handed back to Spark at a time (500 documents each).
PAGES_PER_BATCH = 16


def paged_scan(
    plan: DataFrame,
    base_url: str,
    token_for: Callable[[str, str], str],
    extracted_at: _dt.datetime,
    fetch: Fetch = http_fetch,
    max_concurrency: int = 4,
    policy: RetryPolicy = RetryPolicy(),
    sleep: Callable[[float], None] = time.sleep,
    start_page: int = 1,
    max_pages: int = -1,
) -> DataFrame:
    """Pull every (branch, entity) pair of ``plan`` from the API.

    ``plan`` needs tenant, branch_id, entity, page_size, created_filter,
    fields_param and field_group. ``extracted_at`` is the run's start time,
    shared by every pull of the run.
    """
    ship_package(plan.sparkSession)
    pairs = plan.select(
        "tenant", "branch_id", "entity", "page_size", "created_filter", "fields_param", "field_group"
    ).repartition(max_concurrency, "tenant", "branch_id")

    def pull_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Pages leave the task in small batches, so a long pull never sits
        # whole in a Python worker's memory.
        for frame in frames:
            for pair in frame.to_dict("records"):
                token = token_for(pair["tenant"], pair["branch_id"])
                batch = []
                for row in pull_pages(
                    fetch, base_url, token, pair, extracted_at, policy, sleep, start_page, max_pages
                ):
                    batch.append(row)
                    if len(batch) >= PAGES_PER_BATCH:
                        yield pd.DataFrame(batch, columns=_COLUMNS)
                        batch = []
                if batch:
                    yield pd.DataFrame(batch, columns=_COLUMNS)

    return pairs.mapInPandas(pull_partition, API_PAGES_SCHEMA).withColumn(
        "extracted_at", F.col("extracted_at").cast("timestamp")
    )


def request_plan(status: DataFrame, settings: DataFrame) -> DataFrame:
    """The extraction plan with each entity's field-group name attached."""
    groups = settings.select("entity", "field_group").dropDuplicates(["entity"])
    return status.join(groups, "entity", "left")
