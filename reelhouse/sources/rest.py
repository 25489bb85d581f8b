"""Keyed GET requests against the catalog service, run on executors.

A request table (one row per request) becomes a response table: each partition sends its rows
in order through a transport, pausing between requests, so the number of partitions caps how
many requests are in flight at once. Responses keep status, body and an error text, never the
access key: the key is handed to the transport on the executors and scrubbed from any error.

Sending requests has side effects and Spark may recompute a partition, so callers write the
response table once (see ``plans.crawl``) and parse from what was written.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

# (path, params) -> (http status or None on timeout, body or None, error text or None)
Transport = Callable[[str, dict], tuple]

RESPONSE_COLUMNS = "requested_at timestamp_ntz, received_at timestamp_ntz, http_status int, body string, error string"


class HttpTransport:
    """GET ``base_url + path`` with ``params`` and an access key, with a timeout."""

    def __init__(self, base_url: str, api_key: str | None = None, timeout_seconds: float = 10.0,
                 key_param: str = "api_key"):
        self.base_url = base_url.rstrip("/")
        self.api_key = api_key
        self.timeout_seconds = timeout_seconds
        self.key_param = key_param

    def __call__(self, path: str, params: dict) -> tuple:
        query = dict(params)
        if self.api_key:
            query[self.key_param] = self.api_key
        url = f"{self.base_url}/{path.lstrip('/')}?{urllib.parse.urlencode(query)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_seconds) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else None
            return err.code, body, self.scrub(f"HTTP {err.code}")
        except Exception as err:  # timeouts and connection errors become a response row
            return None, None, self.scrub(f"{type(err).__name__}: {err}")

    def scrub(self, text: str) -> str:
        return text.replace(self.api_key, "***") if self.api_key else text


def send(transport: Transport, path: str, params: dict) -> tuple:
    """One answer as the values of ``RESPONSE_COLUMNS``."""
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    status, body, error = transport(path, params)
    return started, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, body, error


def _columns_of(df: DataFrame) -> str:
    return df.schema.simpleString()[len("struct<"):-1]


def _answers(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=columns)
    out["http_status"] = out["http_status"].astype("Int32")
    return out


def fetch_responses(requests: DataFrame, transport: Transport, path_col: str, param_cols: list[str],
                    partitions: int = 5, pause_seconds: float = 0.25) -> DataFrame:
    """Send one GET per request row; returns the request columns plus response columns.

    ``path_col`` holds the endpoint path and ``param_cols`` the query parameters. At most
    ``partitions`` requests are in flight at once, and each partition pauses ``pause_seconds``
    after every request.
    """
    names = [*requests.columns, "requested_at", "received_at", "http_status", "body", "error"]

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                values = row._asdict()
                rows.append((*row, *send(transport, values[path_col], {c: str(values[c]) for c in param_cols if values[c] is not None})))
                if pause_seconds:
                    time.sleep(pause_seconds)
            yield _answers(rows, names)

    return requests.repartition(partitions).mapInPandas(ask, f"{_columns_of(requests)}, {RESPONSE_COLUMNS}")


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def page_outcome(status: int | None, body: str | None) -> tuple[str, int]:
    """'ok' and the number of results, 'error' for a failed request or a body that isn't JSON, else 'empty'."""
    if status != 200 or body is None:
        return "error", 0
    try:
        answer = json.loads(body, parse_constant=_no_constant)
    except ValueError:
        return "error", 0
    results = answer.get("results") if isinstance(answer, dict) else None
    return ("ok", len(results)) if isinstance(results, list) and results else ("empty", 0)


def fetch_pages(listings: DataFrame, transport: Transport, path_col: str, param_cols: list[str], max_pages: int = 6,
                partitions: int = 5, pause_seconds: float = 0.25) -> DataFrame:
    """Ask for the pages of each listing one after another, up to its first failed or empty one.

    Returns one row per request sent: the listing's columns, ``page``, the response columns, ``outcome`` and ``movies``
    (see ``page_outcome``). A listing's pages are asked for within one task, which pauses after each page with
    results. At most ``partitions`` requests are in flight at once.
    """
    names = [*listings.columns, "page", "requested_at", "received_at", "http_status", "body", "error", "outcome", "movies"]

    def crawl(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                values, rows = row._asdict(), []
                params = {c: str(values[c]) for c in param_cols if values[c] is not None}
                for page in range(1, max_pages + 1):
                    answer = send(transport, values[path_col], params | {"page": str(page)})
                    outcome, movies = page_outcome(answer[2], answer[3])
                    rows.append((*row, page, *answer, outcome, movies))
                    if outcome != "ok":
                        break
                    time.sleep(pause_seconds)
                yield _answers(rows, names)

    schema = f"{_columns_of(listings)}, page int, {RESPONSE_COLUMNS}, outcome string, movies bigint"
    return listings.repartition(partitions).mapInPandas(crawl, schema)
