"""Tests for HTTP fetching using stub transports. The API key and all URLs are fake."""

import gzip
import io
import json
import urllib.error
import urllib.request
import urllib.response
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.errors import PythonException

from roadledger.jobs.landing import land_pull
from roadledger.jobs.queries import live_feed_fetch, requests_to_retry
from roadledger.schemas import COMPLAINTS, STATIONS, VEHICLES
from roadledger.sources import http
from roadledger.sources.responses import extract_feed_records
from roadledger.sources.tables import read_responses, read_table
from roadledger.workspace import iter_adaptive_batches
from tests.builders import make_df
from tests.compare import assert_same_rows

API_KEY = "made-up key/123"


def make_request_plan_df(spark, *paths: str):
    rows = [
        (request_id, "stations", f"https://feed.example/{path}", None)
        for request_id, path in enumerate(paths)
    ]
    return make_df(
        spark, "request_id long, feed string, url string, planned_at timestamp", rows
    )


def test_all_feeds_land_as_readable_input_tables(spark, tmp_path):
    def echo_transport(url, headers, timeout_s):
        assert headers["Accept"] == "application/json"
        params = {
            name: values[0] for name, values in parse_qs(urlsplit(url).query).items()
        }
        assert ("api_key" in params) == ("stations" in url)
        return 200, json.dumps(
            {
                "fuel_stations": [params],
                "results": [{"vin": params.get("model")}],
                "make": "Acme",
            }
        )

    vehicle = ("HOV & KEEL", "É+1 #2", "2021")
    plan_df = (
        http.plan_station_requests(make_df(spark, "state string", [("OR",), ("ME",)]))
        .union(
            http.plan_complaint_requests(
                make_df(spark, COMPLAINTS.request_fields.toDDL(), [vehicle])
            )
        )
        .union(http.plan_vehicle_requests(make_df(spark, "vehicle_id long", [(42,)])))
    )
    land_pull(
        plan_df, str(tmp_path), http.Fetcher({"stations": API_KEY}, echo_transport)
    )

    def read_landed_records(feed, *columns):
        return extract_feed_records(
            read_table(spark, str(tmp_path), feed.table), feed
        ).select(*columns)

    assert "?access=all&fuel_type=all&state=" in plan_df.first().url
    assert_same_rows(read_landed_records(STATIONS, "state"), [("OR",), ("ME",)])
    assert_same_rows(
        read_landed_records(COMPLAINTS, "req_make", "req_model", "req_year", "vin"),
        [(*vehicle, vehicle[1])],
    )
    assert_same_rows(
        read_landed_records(VEHICLES, "vehicle_id", "make"), [(42, "Acme")]
    )


def test_api_key_is_sent_but_redacted_from_output(spark, tmp_path):
    def key_leaking_transport(url, headers, timeout_s):
        api_key = parse_qs(urlsplit(url).query)["api_key"][0]
        if "fail" in url:
            raise OSError(f"cannot reach {url}")
        return 403, f"{api_key} is not valid for {url}"

    fetcher = http.Fetcher({"stations": API_KEY}, key_leaking_transport, attempts=1)
    attempts_df = land_pull(
        make_request_plan_df(spark, "echo?a=1", "fail"), str(tmp_path), fetcher
    )
    expected = [
        ("*** is not valid for https://feed.example/echo?a=1&api_key=***", None),
        (None, "OSError: cannot reach https://feed.example/fail?api_key=***"),
    ]
    assert_same_rows(attempts_df.select("body", "error"), expected)
    assert "made-up" not in repr(fetcher) + repr(attempts_df.collect())


def test_retries_only_transient_failures(spark):
    calls = []

    def flaky_transport(url, headers, timeout_s):
        calls.append(url)
        if url.endswith("silent"):
            raise TimeoutError("timed out")
        return (
            200 if url.endswith("429") and calls.count(url) > 1 else int(url[-3:])
        ), ""

    plan_df = make_request_plan_df(spark, "200", "404", "429", "503", "silent")
    attempts = (
        http.Fetcher(transport=flaky_transport, pause_s=0).fetch(plan_df).collect()
    )
    sorted_attempts = sorted(attempts, key=lambda row: row.response_id)
    statuses = [
        [row.http_status for row in sorted_attempts if row.request_id == request_id]
        for request_id in range(5)
    ]
    assert statuses == [[200], [404], [429, 200], [503] * 3, [None] * 3]
    assert len({row.response_id for row in attempts}) == len(attempts)


def test_retry_plan_completes_interrupted_pull(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    retry_dir = str(tmp_path / "retry")
    make_request_plan_df(spark, "good", "cut").write.parquet(
        f"{data_dir}/planned_requests.parquet"
    )
    full_body = '{"fuel_stations": [{"id": 1}]}'

    truncating_fetcher = http.Fetcher(
        transport=lambda url, *_: (
            200,
            full_body[:9] if url.endswith("cut") else full_body,
        )
    )
    live_feed_fetch(spark, data_dir, data_dir, truncating_fetcher)
    assert_same_rows(
        requests_to_retry(spark, data_dir, retry_dir).select("request_id", "reason"),
        [(1, "bad_json")],
    )

    assert (
        live_feed_fetch(
            spark,
            retry_dir,
            data_dir,
            http.Fetcher(transport=lambda *_: (200, full_body)),
        ).count()
        == 1
    )
    assert requests_to_retry(spark, data_dir, retry_dir).isEmpty()
    assert (
        read_table(spark, data_dir, STATIONS.table)
        .select("response_id")
        .distinct()
        .count()
        == 3
    )


def test_sends_all_planned_requests(spark, tiny_dir):
    attempts_df = live_feed_fetch(
        spark, tiny_dir, fetcher=http.Fetcher(transport=lambda *_: (200, "{}"))
    )
    assert_same_rows(
        attempts_df.select("request_id", "feed", "url"),
        read_table(spark, tiny_dir, "planned_requests").drop("planned_at"),
    )


def test_resumed_fetch_sends_only_remaining_requests(spark, tiny_dir, tmp_path):
    urls = [
        row.url
        for row in read_table(spark, tiny_dir, "planned_requests")
        .orderBy("request_id")
        .collect()
    ]

    def ok_transport(url, *_):
        return 200, '{"fuel_stations": [], "results": []}'

    def fail_on_last_request(url, *_):
        if url == urls[-1]:
            raise RuntimeError("power cut")
        return ok_transport(url)

    def count_landed_responses():
        return sum(
            responses_df.count()
            for responses_df in read_responses(spark, str(tmp_path)).values()
        )

    with pytest.raises(PythonException, match="power cut"):
        live_feed_fetch(
            spark, tiny_dir, str(tmp_path), http.Fetcher(transport=fail_on_last_request)
        )
    assert count_landed_responses() == len(urls) - len(urls) // 2
    assert (
        live_feed_fetch(
            spark, tiny_dir, str(tmp_path), http.Fetcher(transport=ok_transport)
        ).count()
        == len(urls) // 2
    )
    assert live_feed_fetch(
        spark, tiny_dir, str(tmp_path), http.Fetcher(transport=ok_transport)
    ).isEmpty()
    assert count_landed_responses() == len(urls)


def test_large_pull_with_fast_responses_completes_in_few_batches(spark, tmp_path):
    plan_df = http.plan_vehicle_requests(spark.range(40_000).toDF("vehicle_id"))
    attempts_df = land_pull(
        plan_df, str(tmp_path), http.Fetcher(transport=lambda *_: (200, "{}"), tasks=1)
    )
    landed_df = read_table(spark, str(tmp_path), VEHICLES.table)
    assert sorted(
        row.vehicle_id for row in landed_df.select("vehicle_id").collect()
    ) == list(range(40_000))
    assert (
        attempts_df.count()
        == landed_df.select("response_id").distinct().count()
        == 40_000
    )
    # With a single task, each batch writes one file.
    assert 10 <= len(landed_df.inputFiles()) <= 12


def test_explicit_batch_size_stays_fixed(spark, tmp_path):
    plan_df = http.plan_vehicle_requests(spark.range(120).toDF("vehicle_id"))
    land_pull(
        plan_df,
        str(tmp_path),
        http.Fetcher(transport=lambda *_: (200, "{}"), tasks=1),
        requests_per_step=10,
    )
    landed_df = read_table(spark, str(tmp_path), VEHICLES.table)
    assert_same_rows(
        landed_df.groupBy("_metadata.file_name").count().select("count"), [(10,)] * 12
    )


@pytest.mark.parametrize(
    ("items", "seconds_for", "sizes"),
    [
        (1_000, lambda item: 0, [10, 20, 40, 80] + [100] * 8 + [50]),
        (1_000, lambda item: 1, [10, 20] + [30] * 32 + [10]),
        (1_000, lambda item: 60, [10] * 100),
        (
            1_000,
            lambda item: 0 if item < 150 else 60,
            [10, 20, 40, 80, 100] + [10] * 75,
        ),
        (7, lambda item: 0, [4, 3]),
        (0, lambda item: 0, []),
    ],
    ids=["quick", "steady", "slow", "slowing", "few", "none"],
)
def test_batch_size_adapts_to_throughput(items, seconds_for, sizes):
    processed, batch_sizes = [], []
    for batch in iter_adaptive_batches(
        range(items), 10, 30, clock=lambda: sum(map(seconds_for, processed))
    ):
        processed += batch
        batch_sizes.append(len(batch))
    assert processed == list(range(items))
    assert batch_sizes == sizes


def test_default_transport_decompresses_gzip_and_returns_error_statuses(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.full_url.endswith("gone"):
            raise urllib.error.HTTPError(
                request.full_url, 404, "Not Found", {}, io.BytesIO(b"gone")
            )
        content = io.BytesIO(
            gzip.compress(f"é {request.get_header('Accept')}".encode())
        )
        return urllib.response.addinfourl(
            content, {"Content-Encoding": "gzip"}, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http.http_get("https://feed.example/", http.HEADERS, 1) == (
        200,
        "é application/json",
    )
    assert http.http_get("https://feed.example/gone", http.HEADERS, 1) == (404, "gone")


def test_default_transport_rejects_file_urls():
    with pytest.raises(ValueError, match="http"):
        http.http_get(f"file://{__file__}", http.HEADERS, 1)
