"""Tests for the HTTP client, using a fake transport that returns stubbed responses without network access."""

from __future__ import annotations

import io
import json
import os
import sys
from dataclasses import dataclass, field

import pytest
import requests
from pyspark import TaskContext, cloudpickle
from pyspark.sql.functions import count_distinct

from lapwright.plans.bronze import refresh_bronze
from lapwright.plans.landing import fetch_responses, season_requests
from lapwright.sources.live import HttpClient, LiveApi
from tests.compare import sorted_tuples

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUEST = {
    "base_url": "https://timing.example/v1/",
    "endpoint": "laps",
    "params": "session_key=1",
}


class FakeTransport(requests.adapters.HTTPAdapter):
    def __init__(self, handler):
        super().__init__()
        self.reply = handler

    def send(self, request, timeout=None, **kwargs):
        status, body, headers = self.reply(request.url, timeout)
        if status is None:
            raise requests.Timeout
        response = requests.Response()
        response.status_code, response.raw, response.request = (
            status,
            io.BytesIO(body.encode()),
            request,
        )
        response.headers.update(headers)
        return response


def make_stub_session(handler) -> requests.Session:
    session = requests.Session()
    session.mount("https://", FakeTransport(handler))
    return session


@dataclass(frozen=True)
class NoSleepClient(HttpClient):
    pauses: list = field(default_factory=list)

    def wait(self, seconds):
        self.pauses.append(seconds)


@pytest.mark.parametrize(
    ("script", "answer", "pauses"),
    [
        ([(200, '["é"]', {})], (200, '["é"]'), []),
        ([(404, "none", {})], (404, "none"), []),
        ([(None, "", {}), (503, "", {}), (200, "[]", {})], (200, "[]"), [1, 2]),
        (
            [
                (429, "", {"Retry-After": "7"}),
                (429, "", {"Retry-After": "9999"}),
                (500, "x", {}),
            ],
            (500, "x"),
            [7, 120],
        ),
        ([(None, "", {})] * 3, (None, None), [1, 2]),
    ],
)
def test_retries_only_transient_errors(script, answer, pauses):
    calls = []

    def handle_request(url, timeout):
        calls.append((url, timeout))
        return script[len(calls) - 1]

    client = NoSleepClient()
    assert client.get(make_stub_session(handle_request), REQUEST) == answer
    assert calls == [("https://timing.example/v1/laps?session_key=1", 30)] * len(script)
    assert client.pauses == pauses


def test_refresh_requests_each_url_once_from_executors(namespace, tmp_path):
    def handle_request(url, timeout):
        with open(tmp_path / f"{os.getpid()}.calls", "a") as log_file:
            print(url, file=log_file)
        if "/sessions?" in url:
            return (
                200,
                json.dumps(
                    [{"session_key": key, "session_type": "Race"} for key in range(40)]
                ),
                {},
            )
        return (
            (200, json.dumps([{"session_key": url.rpartition("=")[2]}]), {})
            if "/laps?" in url
            else (404, "", {})
        )

    refresh_bronze(
        namespace,
        LiveApi(["https://timing.example"] * 2, 2, make_stub_client(handle_request)),
        [2024],
    )
    urls = [
        url
        for log_path in tmp_path.glob("*.calls")
        for url in log_path.read_text().split()
    ]
    assert len(urls) == len(set(urls)) == 2 + 4 * 40
    assert not (tmp_path / f"{os.getpid()}.calls").exists()
    assert sorted_tuples(namespace.table("bronze_laps"), "session_key") == [
        (key,) for key in range(40)
    ]


def make_stub_client(handler) -> HttpClient:
    class StubClient(HttpClient):
        def connect(self):
            return make_stub_session(handler)

    return StubClient()


def test_resume_after_crash_refetches_at_most_the_in_flight_chunk_by_default(
    namespace, tmp_path
):
    def make_api(log_path, fail_after=None):
        def handle_request(url, timeout):
            if "/sessions?" in url:
                return (
                    200,
                    json.dumps(
                        [
                            {"session_key": key, "session_type": "Race"}
                            for key in range(50)
                        ]
                    ),
                    {},
                )
            if fail_after and len(log_path.read_text().split()) >= fail_after:
                raise RuntimeError("machine lost")
            with open(log_path, "a") as log_file:
                print(url, file=log_file)
            return 200, "[]", {}

        log_path.touch()
        return LiveApi(
            ["https://timing.example"], client=make_stub_client(handle_request)
        )

    with pytest.raises(Exception, match="machine lost"):
        fetch_responses(namespace, make_api(tmp_path / "first", fail_after=150), [2024])
    source = make_api(tmp_path / "second")
    assert fetch_responses(namespace, source, [2024], resume=True).count() == 2 + 4 * 50
    first_run_urls, second_run_urls = (
        (tmp_path / name).read_text().split() for name in ("first", "second")
    )
    assert len(second_run_urls) == 4 * 50 - 2 * source.chunk_requests
    assert len(set(first_run_urls) & set(second_run_urls)) < source.chunk_requests


@pytest.mark.parametrize("services", [1, 12])
def test_fetch_parallelism_scales_with_services_and_is_capped_per_service(
    spark, services
):
    client = make_stub_client(
        lambda url, timeout: (200, str(TaskContext.get().partitionId()), {})
    )
    source = LiveApi(
        [f"https://series-{number}.example" for number in range(services)], 2, client
    )
    responses = source.fetch(
        season_requests(source.services(spark), range(2000, 2012), ["meetings"]),
        ["meetings"],
    )
    assert responses.select("body").distinct().count() >= services
    assert (
        responses.groupBy("base_url")
        .agg(count_distinct("body").alias("tasks"))
        .filter("tasks > 2")
        .isEmpty()
    )
