"""The live timing API, called from the executors."""

from __future__ import annotations

import sys
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import requests as http
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from lapwright.operators.rows import create_literal_df
from lapwright.schemas import INT, REQUEST_KEY, STRING, TIMESTAMP, columns
from lapwright.session import materialize

# Serialize this module with the tasks, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTTP status codes for transient errors, which are retried.
_TRANSIENT_STATUSES = (408, 429, 500, 502, 503, 504)
_MAX_WAIT_SECONDS = 120.0
# Maximum number of responses a worker buffers before yielding them to Spark.
_RESPONSES_PER_BATCH = 64


@dataclass(frozen=True)
class HttpClient:
    """Per-task HTTP client with retries. Override `connect` to add credentials or a proxy."""

    timeout_seconds: float = 30.0
    attempts: int = 3
    backoff_seconds: float = 1.0

    def connect(self) -> http.Session:
        """Create the HTTP session (connection pool) for one task."""
        return http.Session()

    def wait(self, seconds: float) -> None:
        """Sleep before retrying."""
        time.sleep(seconds)

    def get(
        self, session: http.Session, request: Mapping
    ) -> tuple[int | None, str | None]:
        """Return the response status and body, retrying transient errors. Both are None if there is no response."""
        url = f"{request['base_url'].rstrip('/')}/{request['endpoint']}?{request['params']}"
        for attempt in range(1, self.attempts + 1):
            delay = self.backoff_seconds * 2 ** (attempt - 1)
            try:
                response = session.get(url, timeout=self.timeout_seconds)
            except http.RequestException:
                result = None, None
            else:
                result = response.status_code, response.content.decode(
                    "utf-8-sig", errors="replace"
                )
                if response.status_code not in _TRANSIENT_STATUSES:
                    break
                retry_after = response.headers.get("Retry-After", "")
                delay = float(retry_after) if retry_after.isdecimal() else delay
            if attempt < self.attempts:
                self.wait(min(delay, _MAX_WAIT_SECONDS))
        return result

    def answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send the requests in one partition and append the fetched_at, status and body columns."""
        with self.connect() as session:
            for batch in batches:
                for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    chunk = batch.slice(offset, _RESPONSES_PER_BATCH)
                    responses = [
                        (datetime.now(timezone.utc), *self.get(session, request))
                        for request in chunk.to_pylist()
                    ]
                    timestamps, statuses, bodies = zip(*responses)
                    yield (
                        chunk.append_column(
                            "fetched_at",
                            pa.array(timestamps, pa.timestamp("us", "UTC")),
                        )
                        .append_column("status", pa.array(statuses, pa.int32()))
                        .append_column("body", pa.array(bodies, pa.string()))
                    )


@dataclass(frozen=True)
class LiveApi:
    """Fetches from the services at `base_urls`, with at most `connections` requests in flight to each.

    Each connection makes about `requests_per_commit` requests before their responses are durably committed.
    """

    base_urls: Sequence[str]
    connections: int = 8
    client: HttpClient = HttpClient()
    requests_per_commit: int = 8

    @property
    def chunk_requests(self) -> int:
        return self.connections * self.requests_per_commit

    def services(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(
            spark,
            [(url,) for url in sorted(set(self.base_urls))],
            columns(base_url=STRING),
        )

    def fetch(self, requests: DataFrame, endpoints: Sequence[str]) -> DataFrame:
        """Fetch and materialize raw responses, so that parsing neither holds a connection open nor repeats a request."""
        schema = columns(
            *requests.schema, fetched_at=TIMESTAMP, status=INT, body=STRING
        )
        connection_bucket = pmod(xxhash64(*REQUEST_KEY), lit(self.connections))
        num_partitions = self.connections * max(len(set(self.base_urls)), 1)
        responses = requests.repartition(
            num_partitions, "base_url", connection_bucket
        ).mapInArrow(self.client.answer_batches, schema)
        return materialize(responses).withColumn(
            "response_id", xxhash64(*REQUEST_KEY, "fetched_at")
        )
