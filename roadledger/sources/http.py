"""Plan the HTTP requests for a pull and send them concurrently from the executors."""

import gzip
import sys
import time
import urllib.error
import urllib.request
import zlib
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.parse import quote_plus, urlencode, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    current_timestamp,
    format_string,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    shiftrightunsigned,
    try_url_decode,
    url_encode,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from roadledger.schemas import (
    COMPLAINTS,
    INT,
    LONG,
    STATIONS,
    TEXT,
    TIMESTAMP,
    VEHICLES,
    Feed,
    struct,
)

# Public API endpoints of the three feeds.
STATIONS_URL = "https://developer.nrel.gov/api/alt-fuel-stations/v1.json"
COMPLAINTS_URL = "https://api.nhtsa.gov/complaints/complaintsByVehicle"
VEHICLES_URL = "https://www.fueleconomy.gov/ws/rest/vehicle"

# The fuel-economy feed returns XML unless the Accept header requests JSON.
HEADERS = {"Accept": "application/json", "Accept-Encoding": "gzip"}
KEY_PARAMETER = "api_key"
_COMPLAINT_PARAMETERS = {
    "make": "req_make",
    "model": "req_model",
    "modelYear": "req_year",
}

_ATTEMPT_SCHEMA = struct(
    request_id=LONG,
    feed=TEXT,
    url=TEXT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=TEXT,
    error=TEXT,
)
_REQUESTS_IN_MEMORY = 256

Transport = Callable[[str, Mapping[str, str], float], tuple[int, str]]

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _build_url(base_url: str, params: Mapping[str, Column]) -> Column:
    pairs = (
        concat(lit(f"{name}="), url_encode(value.cast("string")))
        for name, value in params.items()
    )
    return concat(
        lit(base_url + ("&" if "?" in base_url else "?")), concat_ws("&", *pairs)
    )


def _plan_requests(params_df: DataFrame, feed: Feed, url: Column) -> DataFrame:
    request_id = (
        col("request_id")
        if "request_id" in params_df.columns
        else shiftrightunsigned(xxhash64(url), 1)
    )
    return params_df.select(
        request_id.cast("long").alias("request_id"),
        lit(feed.name).alias("feed"),
        url.alias("url"),
        current_timestamp().alias("planned_at"),
    )


def plan_station_requests(
    params_df: DataFrame, base_url: str = STATIONS_URL
) -> DataFrame:
    """Plan one request per row of query parameters; `access`, `fuel_type` and `state` default to `all`.

    In all three planners, an optional `request_id` column orders the requests. It defaults to a hash of the URL.
    """
    defaults = dict.fromkeys(("access", "fuel_type", "state"), lit("all"))
    params = {
        name: params_df[name] for name in params_df.columns if name != "request_id"
    }
    return _plan_requests(params_df, STATIONS, _build_url(base_url, defaults | params))


def complaint_url(
    make_col: str, model_col: str, year_col: str, base_url: str = COMPLAINTS_URL
) -> Column:
    """Build a vehicle's complaints URL from the given make, model and year columns."""
    return _build_url(
        base_url,
        dict(zip(_COMPLAINT_PARAMETERS, map(col, (make_col, model_col, year_col)))),
    )


def plan_complaint_requests(
    vehicles_df: DataFrame, base_url: str = COMPLAINTS_URL
) -> DataFrame:
    """Plan one request per row of `req_make`, `req_model` and `req_year`."""
    return _plan_requests(
        vehicles_df,
        COMPLAINTS,
        complaint_url(*_COMPLAINT_PARAMETERS.values(), base_url),
    )


def plan_vehicle_requests(
    vehicles_df: DataFrame, base_url: str = VEHICLES_URL
) -> DataFrame:
    """Plan one request per `vehicle_id`."""
    return _plan_requests(
        vehicles_df, VEHICLES, format_string("%s/%d", lit(base_url), "vehicle_id")
    )


def parse_request_fields(feed: Feed) -> list[Column]:
    """Parse the feed's request fields from the `url` column."""

    def extract_query_param(name: str) -> Column:
        return try_url_decode(regexp_extract("url", rf"[?&]{name}=([^&#]*)", 1))

    values = {
        column: extract_query_param(name)
        for name, column in _COMPLAINT_PARAMETERS.items()
    }
    values["vehicle_id"] = regexp_extract("url", r"/(\d+)(?:[?#]|\z)", 1).try_cast(
        "long"
    )
    return [values[name].alias(name) for name in feed.request_fields.names]


def http_get(url: str, headers: Mapping[str, str], timeout_s: float) -> tuple[int, str]:
    """Send a GET request and return its status and body, even for HTTP errors. This is the default transport."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("Only http and https addresses can be fetched")
    try:
        response = urllib.request.urlopen(
            urllib.request.Request(url, headers=dict(headers)), timeout=timeout_s
        )
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        content = response.read()
        if response.headers.get("Content-Encoding") == "gzip":
            content = gzip.decompress(content)
        return response.status, content.decode("utf-8-sig", errors="replace")


@dataclass(frozen=True)
class Fetcher:
    """A distributed HTTP client with bounded concurrency and retries.

    At most `tasks` * `threads` requests are in flight at once. Increase these as far as the feeds allow;
    they do not scale with cluster size, because that could overload a public API.

    `access_keys` maps feed names to API keys. A key is added to the URL only when the request is sent, and is
    redacted from response bodies and errors. A request that gets no response, a 429 or a server error is
    tried up to `attempts` times, with exponential backoff starting at `pause_s` seconds.
    """

    access_keys: Mapping[str, str] = field(default_factory=dict, repr=False)
    transport: Transport = http_get
    tasks: int = 8
    threads: int = 4
    timeout_s: float = 30.0
    attempts: int = 3
    pause_s: float = 0.2

    def _attempt(self, request: dict) -> dict:
        api_key = self.access_keys.get(request["feed"])
        status = body = error = None
        try:
            url = urlsplit(request["url"])
            if api_key:
                url = url._replace(
                    query="&".join(
                        filter(None, [url.query, urlencode({KEY_PARAMETER: api_key})])
                    )
                )
            status, body = self.transport(url.geturl(), HEADERS, self.timeout_s)
        except (OSError, EOFError, ValueError, HTTPException, zlib.error) as exc:
            error = f"{type(exc).__name__}: {exc}"
        if api_key:
            body, error = (
                text
                and text.replace(api_key, "***").replace(quote_plus(api_key), "***")
                for text in (body, error)
            )
        return request | {
            "fetched_at": datetime.now(timezone.utc),
            "http_status": status,
            "body": body,
            "error": error,
        }

    def _attempt_all(
        self, requests: list[dict], pool: ThreadPoolExecutor
    ) -> Iterator[list[dict]]:
        for attempt in range(self.attempts):
            if attempt and requests:
                time.sleep(self.pause_s * 2 ** (attempt - 1))
            retryable_requests = []
            for start in range(0, len(requests), _REQUESTS_IN_MEMORY):
                batch = requests[start : start + _REQUESTS_IN_MEMORY]
                responses = list(pool.map(self._attempt, batch))
                for request, status in zip(
                    batch, (response["http_status"] for response in responses)
                ):
                    if status is None or status == 429 or status >= 500:
                        retryable_requests.append(request)
                yield responses
            requests = retryable_requests

    def fetch(self, planned_df: DataFrame, first_response_id: int = 0) -> DataFrame:
        """Fetch the planned requests and return one row per attempt. A request's retries get higher `response_id`s.

        Every action on the result resends the requests, so materialize it before reusing it.
        """
        arrow_schema = to_arrow_schema(_ATTEMPT_SCHEMA)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(self.threads) as pool:
                for batch in batches:
                    for responses in self._attempt_all(batch.to_pylist(), pool):
                        yield pa.RecordBatch.from_pylist(responses, arrow_schema)

        requests_df = planned_df.select("request_id", "feed", "url").repartition(
            self.tasks, "request_id"
        )
        attempts_df = requests_df.mapInArrow(fetch_partition, _ATTEMPT_SCHEMA)
        return attempts_df.withColumn(
            "response_id", monotonically_increasing_id() + first_response_id
        )


def as_responses(attempts_df: DataFrame, feed: Feed) -> DataFrame:
    """Filter fetch attempts to one feed and convert them to its landed response schema."""
    return (
        attempts_df.where(col("feed") == feed.name)
        .select("*", *parse_request_fields(feed))
        .select(*feed.response.names)
    )
