"""Landing layer: plan the API requests for a refresh and land each response once.

Requests are DataFrame rows. Season requests are derived from the list of services and per-race requests
from the landed session responses, so keys and records are never collected to the Spark driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from lapwright.functions.payloads import infer_field_schemas
from lapwright.operators.rows import first_per_key
from lapwright.schemas import API_RESPONSES, BIGINT, REQUEST_KEY, STRING, columns
from lapwright.session import materialize, materialize_with_metrics, work_scope
from lapwright.sources.api import (
    ApiSource,
    RecordedApi,
    is_valid_response,
    with_verdict,
    latest_attempts,
    parse_records,
)
from lapwright.sources.folder import DataFolder
from lapwright.sources.namespace import Namespace
from lapwright.timing import is_race

SEASONS = (2023, 2024, 2025)
SEASON_ENDPOINTS = ("meetings", "sessions")
RACE_ENDPOINTS = ("drivers", "laps", "pit", "weather")
ENDPOINTS = SEASON_ENDPOINTS + RACE_ENDPOINTS

LANDING_TABLE = "api_landing"

_RESPONSE_COLUMNS = [*API_RESPONSES.names, "verdict", "records"]
# Request metadata stored with each response: the requested season and the number of times its session is listed.
_REQUEST_METADATA_COLUMNS = ["season", "listings"]


def season_requests(
    services: DataFrame, seasons: Sequence[int], endpoints: Sequence[str]
) -> DataFrame:
    """Build one request per service, endpoint and season."""
    return (
        services.withColumn("endpoint", explode(lit(list(endpoints))))
        .withColumn("season", explode(lit(sorted(set(seasons))).cast("array<bigint>")))
        .withColumns(
            {"params": concat(lit("year="), "season"), "listings": lit(1).cast(BIGINT)}
        )
    )


def race_requests(season_responses: DataFrame, endpoints: Sequence[str]) -> DataFrame:
    """Build one request per endpoint and race session, deduplicating sessions that a service lists more than once."""
    session_responses = season_responses.filter(col("endpoint") == "sessions")
    sessions = parse_records(
        session_responses, columns(session_key=BIGINT, session_type=STRING), "base_url"
    )
    return (
        sessions.filter(is_race() & col("session_key").isNotNull())
        .groupBy("base_url", concat(lit("session_key="), "session_key").alias("params"))
        .agg(count("*").alias("listings"))
        .withColumn("endpoint", explode(lit(list(endpoints))))
        .withColumn("season", lit(None).cast(BIGINT))
    )


def fetch_responses(
    namespace: Namespace,
    source: ApiSource,
    seasons: Sequence[int] = SEASONS,
    endpoints: Sequence[str] = ENDPOINTS,
    *,
    resume: bool = False,
) -> DataFrame:
    """Fetch the data needed for `endpoints` and return one landed response per request, with its validation verdict.

    With `resume`, valid responses landed by an interrupted run are kept and marked `reused`, and
    only the remaining requests are sent. Per-race requests are committed in chunks of the source's
    `chunk_requests` per service, so an interruption loses at most the chunk in flight.
    """
    race_endpoints = [endpoint for endpoint in RACE_ENDPOINTS if endpoint in endpoints]
    season_endpoints = [
        e
        for e in SEASON_ENDPOINTS
        if e in endpoints or (race_endpoints and e == "sessions")
    ]
    run = _LandingRun(
        namespace, source, resume and namespace.is_complete(LANDING_TABLE)
    )

    requests = season_requests(
        source.services(namespace.spark), seasons, season_endpoints
    )
    run.land(run.unanswered(requests), season_endpoints)
    if race_endpoints:
        per_race_requests = race_requests(run.answers(requests), race_endpoints)
        run.land_in_chunks(run.unanswered(per_race_requests), race_endpoints)
        requests = requests.unionByName(per_race_requests)
    return run.answers(requests)


def planned_requests(
    spark: SparkSession, source: ApiSource, seasons: Sequence[int] = SEASONS
) -> DataFrame:
    """Return the requests that a refresh would make, fetching only the session lists."""
    per_season_requests = season_requests(
        source.services(spark), seasons, SEASON_ENDPOINTS
    )
    session_responses = materialize(
        with_verdict(
            source.fetch(
                per_season_requests.filter(col("endpoint") == "sessions"), ["sessions"]
            )
        )
    )
    return per_season_requests.unionByName(
        race_requests(session_responses, RACE_ENDPOINTS)
    ).select(*REQUEST_KEY, "listings")


def restore_landing(
    namespace: Namespace,
    attempts: DataFrame,
    started_at: datetime,
    stopped_at: datetime,
) -> None:
    """Rebuild an interrupted run's landing table from its attempt log so that it can be resumed."""
    run_attempts = attempts.filter(
        (col("fetched_at") >= started_at) & (col("fetched_at") < stopped_at)
    )
    null_metadata = {name: lit(None).cast(BIGINT) for name in _REQUEST_METADATA_COLUMNS}
    responses = with_verdict(latest_attempts(run_attempts)).withColumns(null_metadata)
    namespace.replace(LANDING_TABLE, _landing_rows(responses, "restored"), ["endpoint"])


def _landing_rows(responses: DataFrame, run_id: str) -> DataFrame:
    """Build landing table rows from responses that have a validation verdict.

    Field names and schemas are stored in `fields`, so later schema inference does not read the response bodies.
    """
    fields = when(
        col("records") > 0, infer_field_schemas(responses.sparkSession, col("body"))
    )
    return responses.select(
        *_RESPONSE_COLUMNS,
        fields.alias("fields"),
        *_REQUEST_METADATA_COLUMNS,
        lit(run_id).alias("run_id"),
    )


class _LandingRun:
    """Reads and writes the landing table for one run. The first write overwrites the table unless resuming."""

    def __init__(self, namespace: Namespace, source: ApiSource, resuming: bool) -> None:
        self._namespace = namespace
        self._source = source
        self._resuming = resuming
        self._id = uuid.uuid4().hex
        self._appending = resuming

    def unanswered(self, requests: DataFrame) -> DataFrame:
        """Return the requests that have no valid response yet."""
        if not self._resuming:
            return requests
        return requests.join(
            self._namespace.table(LANDING_TABLE).filter(is_valid_response()),
            REQUEST_KEY,
            "left_anti",
        )

    @work_scope()
    def land_in_chunks(self, requests: DataFrame, endpoints: Sequence[str]) -> None:
        """Fetch and land all responses in chunks, each with a bounded number of requests per service."""
        # Each window partition holds only one service's request keys, a volume that a few connections must be able to fetch.
        request_number = row_number().over(
            Window.partitionBy("base_url").orderBy("params", "endpoint")
        )
        chunked_requests = requests.withColumn(
            "chunk", ceil(request_number / self._source.chunk_requests)
        )
        pending_requests, metrics = materialize_with_metrics(
            chunked_requests, chunks=F.max("chunk")
        )
        for chunk_index in range(metrics["chunks"] or 0):
            self.land(
                pending_requests.filter(col("chunk") == chunk_index + 1).drop("chunk"),
                endpoints,
            )

    @work_scope()
    def land(self, requests: DataFrame, endpoints: Sequence[str]) -> None:
        """Send the requests and store their responses in a single write."""
        landing_df = _landing_rows(
            with_verdict(self._source.fetch(requests, endpoints)), self._id
        )
        write = self._namespace.append if self._appending else self._namespace.replace
        write(LANDING_TABLE, landing_df, ["endpoint"])
        self._appending = True

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return the responses to `requests`, which must be all the requests given to this run so far."""
        landed_responses = (
            self._namespace.table(LANDING_TABLE)
            .withColumn("reused", col("run_id") != self._id)
            .drop("run_id")
        )
        if not self._resuming:
            return landed_responses
        # Deduplicate: files left by an interrupted write can become visible later, so a request may have landed twice.
        candidate_responses = landed_responses.filter(
            is_valid_response() | ~col("reused")
        ).drop(*_REQUEST_METADATA_COLUMNS)
        deduplicated_responses = first_per_key(
            candidate_responses,
            REQUEST_KEY,
            [col("reused"), desc("fetched_at"), desc("response_id")],
        )
        return requests.join(deduplicated_responses.hint("shuffle_merge"), REQUEST_KEY)


def ingest_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a refresh, returning every request it needs and how many times each response would be loaded."""
    return planned_requests(spark, RecordedApi(DataFolder(spark, data_dir).responses))
