"""Crawling the movie-catalogue web API from Spark executors.

Listing walks (run, year, genre) and detail requests (film ids) are spread
over tasks with ``mapInPandas``; each task calls a ``fetch(kind, params)``
function that returns ``(status, body)``. Every response, failures
included, becomes a row, so the stored-response jobs
(:mod:`cinelake.plans.ingest`) parse them later and a retried task only
repeats its own requests. Concurrency is bounded by the number of tasks and
each task spaces its requests, which caps the request rate.

:func:`http_fetch` builds the default fetcher: HTTP GET with a timeout,
retries with exponential backoff on 429/5xx and timeouts, and a minimum
interval between requests. Credentials are passed in by the caller and
never stored in a DataFrame column.
"""

from __future__ import annotations

import datetime as _dt
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Ship the crawl functions to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fetch = Callable[[str, dict], tuple[int, str | None]]

# The crawler's defaults: release years 1985-2001, the comedy genre, and at
# most ten listing pages per walk.
DEFAULT_YEARS = tuple(range(1985, 2002))
DEFAULT_GENRES = (35,)
MAX_PAGES = 10
RETRY_STATUSES = (0, 429, 500, 502, 503, 504)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("Ano", T.LongType()),
        T.StructField("Genre_ID", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)


def http_fetch(
    listing_url: str,
    detail_url: str,
    credentials: dict[str, str] | None = None,
    timeout: float = 10.0,
    min_interval: float = 0.25,
) -> Fetch:
    """An HTTP GET fetcher. ``listing_url`` is formatted with ``year``,
    ``genre`` and ``page``; ``detail_url`` with ``id``; ``credentials`` are
    added as query parameters. A timeout or connection failure gives status 0."""
    state = {"last": 0.0}

    def fetch(kind: str, params: dict) -> tuple[int, str | None]:
        wait = state["last"] + min_interval - time.monotonic()
        if wait > 0:
            time.sleep(wait)
        url = (listing_url if kind == "listing" else detail_url).format(**params)
        if credentials:
            sep = "&" if "?" in url else "?"
            url = url + sep + urllib.parse.urlencode(credentials)
        try:
            with urllib.request.urlopen(url, timeout=timeout) as r:
                return int(r.status), r.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return int(e.code), e.read().decode("utf-8", "replace") if e.fp else None
        except (urllib.error.URLError, TimeoutError, OSError):
            return 0, None
        finally:
            state["last"] = time.monotonic()

    return fetch


def with_retries(fetch: Fetch, retries: int = 3, backoff: float = 1.0) -> Callable[[str, dict], list[tuple[int, str | None]]]:
    """All attempts of one request: retried on 429, 5xx and timeouts with
    exponential backoff, stopping at the first other status."""

    def attempts(kind: str, params: dict) -> list[tuple[int, str | None]]:
        out = []
        for i in range(retries + 1):
            status, body = fetch(kind, params)
            out.append((status, body))
            if status not in RETRY_STATUSES:
                break
            if i < retries and backoff > 0:
                time.sleep(backoff * (2**i))
        return out

    return attempts


def now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def request_ids(task: int | None = None) -> Iterator[int]:
    """Ids that grow with time: microseconds, then 12 bits for the task, so that up to 4096 tasks never share one."""
    task, last = (TaskContext.get().partitionId() if task is None else task) % 4096, 0
    while True:
        last = max(last + 1, time.time_ns() // 1000)
        yield last << 12 | task


def walk_requests(spark, run_id: int, years=DEFAULT_YEARS, genres=DEFAULT_GENRES) -> DataFrame:
    """One row per listing walk (run_id, Ano, Genre_ID) of a crawl run."""
    rows = [(int(run_id), int(y), int(g)) for y in years for g in genres]
    return spark.createDataFrame(rows, "run_id bigint, Ano bigint, Genre_ID bigint")


def crawl_listing_api(walks: DataFrame, fetch: Fetch, max_pages: int = MAX_PAGES, partitions: int | None = None) -> DataFrame:
    """Walk each (run_id, Ano, Genre_ID) page by page and return every response.

    A walk stops after a non-200 page (which is stored), after the first
    page p whose body says ``total_pages <= p``, or at ``max_pages``.
    """

    def walk_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_ = request_ids()
        for b in batches:
            out = []
            for run_id, year, genre in zip(b["run_id"], b["Ano"], b["Genre_ID"]):
                for page in range(1, max_pages + 1):
                    status, body = fetch("listing", {"year": int(year), "genre": int(genre), "page": page})
                    out.append((next(ids_), run_id, year, genre, page, status, body, now()))
                    if status != 200:
                        break
                    try:
                        total = json.loads(body).get("total_pages") if body else None
                    except ValueError:
                        total = None
                    if total is not None and int(total) <= page:
                        break
            yield pd.DataFrame(out, columns=[f.name for f in PAGE_SCHEMA.fields])

    w = walks.select("run_id", "Ano", "Genre_ID")
    if partitions:
        w = w.repartition(partitions)
    return w.mapInPandas(walk_all, PAGE_SCHEMA)


def fetch_film_details_api(
    listed: DataFrame, fetch: Fetch, retries: int = 3, backoff: float = 1.0, partitions: int | None = None
) -> DataFrame:
    """One detail request per distinct listed film id, with retries; every
    attempt is returned as a row (request_id, id, attempt, status, body, fetched_at)."""
    attempts = with_retries(fetch, retries, backoff)

    def fetch_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_ = request_ids()
        for b in batches:
            out = []
            for film_id in b["id"]:
                for i, (status, body) in enumerate(attempts("detail", {"id": int(film_id)}), start=1):
                    out.append((next(ids_), int(film_id), i, status, body, now()))
            yield pd.DataFrame(out, columns=[f.name for f in DETAIL_SCHEMA.fields])

    ids = listed.select("id").where("id IS NOT NULL").distinct()
    if partitions:
        ids = ids.repartition(partitions)
    return ids.mapInPandas(fetch_all, DETAIL_SCHEMA)
