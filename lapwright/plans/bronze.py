"""Bronze layer: raw API records in six tables, with no cleaning or filtering.

Each load is reported as a `TableLoad`, and `Namespace.preview` shows five rows of the stored table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from functools import partial
from logging import getLogger
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    inline,
    lit,
    regexp_replace,
    sequence,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from lapwright import schemas
from lapwright.functions.json_types import infer_common_type, parse_shape
from lapwright.functions.payloads import try_cast_text
from lapwright.functions.text import quoted
from lapwright.operators.rows import create_literal_df
from lapwright.plans.landing import (
    ENDPOINTS,
    SEASONS,
    fetch_responses,
    restore_landing,
    season_requests,
)
from lapwright.schemas import BIGINT, REQUEST_KEY, STRING, columns
from lapwright.session import run_concurrently
from lapwright.sources.api import (
    ApiSource,
    RecordedApi,
    get_failed_responses,
    is_valid_response,
    with_verdict,
    parse_records,
)
from lapwright.sources.folder import DataFolder
from lapwright.sources.namespace import Namespace

log = getLogger(__name__)

# Maps each endpoint to its table name and declared schema.
BRONZE_TABLES = {
    "meetings": ("bronze_meetings", schemas.BRONZE_MEETINGS),
    "sessions": ("bronze_sessions", schemas.BRONZE_SESSIONS),
    "drivers": ("bronze_drivers", schemas.BRONZE_DRIVERS),
    "laps": ("bronze_laps", schemas.BRONZE_LAPS),
    "pit": ("bronze_pit_stops", schemas.BRONZE_PIT_STOPS),
    "weather": ("bronze_weather", schemas.BRONZE_WEATHER),
}
FAILURES_TABLE = "failed_requests"
ANSWERS_TABLE = "api_answers"


class TableLoad(NamedTuple):
    """Load metrics for one table, and whether it was written, skipped or failed."""

    table_name: str
    requests: int
    failed_requests: int
    row_count: int
    column_count: int
    outcome: str


_LOAD_REPORT_SCHEMA = columns(
    table_name=STRING,
    requests=BIGINT,
    failed_requests=BIGINT,
    row_count=BIGINT,
    column_count=BIGINT,
    outcome=STRING,
)


class IngestionFailed(RuntimeError):
    """Raised when a required request has no valid response. No bronze table is modified."""

    def __init__(self, message: str, loads: Sequence[TableLoad]) -> None:
        super().__init__(message)
        self.loads = loads


def refresh_bronze(
    namespace: Namespace,
    source: ApiSource,
    seasons: Sequence[int] = SEASONS,
    *,
    resume: bool = False,
) -> list[TableLoad]:
    """Fetch the seasons and their races, then overwrite the six bronze tables.

    Raises `IngestionFailed` if any request fails; rerun with `resume` to retry only the failed requests.
    """
    return load_bronze(
        namespace, fetch_responses(namespace, source, seasons, resume=resume)
    )


def load_bronze(
    namespace: Namespace, answers: DataFrame, endpoints: Sequence[str] = ENDPOINTS
) -> list[TableLoad]:
    """Overwrite the tables for `endpoints` from landed responses. If any request failed, none is written.

    An endpoint without records keeps its existing table, since an empty response does not prove the data was deleted.
    """
    selected_responses = answers.filter(col("endpoint").isin(*endpoints))
    endpoint_counts, field_types = run_concurrently(
        namespace.spark,
        [
            partial(_count_by_endpoint, answers),
            partial(_infer_field_types, selected_responses),
        ],
    )
    has_failures = any(
        failure_count for _, failure_count, _ in endpoint_counts.values()
    )

    def load_table(endpoint: str) -> TableLoad:
        table_name, _ = BRONZE_TABLES[endpoint]
        request_count, failure_count, record_count = endpoint_counts.get(
            endpoint, (0, 0, 0)
        )
        column_names = (
            {*field_types[endpoint], "year"}
            if record_count and endpoint == "meetings"
            else field_types[endpoint]
        )
        outcome = "failed" if has_failures else "written" if record_count else "skipped"
        if outcome == "written":
            record_count = namespace.replace(
                table_name,
                parse_bronze_records(answers, endpoint, field_types[endpoint]),
            ).rows
        return TableLoad(
            table_name,
            request_count,
            failure_count,
            record_count,
            len(column_names),
            outcome,
        )

    load_results = run_concurrently(
        namespace.spark, [partial(load_table, endpoint) for endpoint in endpoints]
    )
    if has_failures or namespace.has(FAILURES_TABLE):
        report_failures(namespace, answers)
    if has_failures:
        raise IngestionFailed(
            f"Some requests failed; see {namespace.name}.{FAILURES_TABLE}", load_results
        )
    return load_results


def parse_bronze_records(
    answers: DataFrame, endpoint: str, field_types: Mapping[str, DataType] | None = None
) -> DataFrame:
    """Parse an endpoint's records into its declared columns, followed by any extra fields in `field_types`.

    A session that is listed twice is loaded twice. Meetings get the requested season as their year, and laps get
    `received_at`, the response timestamp, which distinguishes versions of the same lap.
    """
    declared_schema = BRONZE_TABLES[endpoint][1]
    extra_fields = [
        StructField(*field)
        for field in sorted((field_types or {}).items())
        if field[0] not in declared_schema.names
    ]
    exploded_responses = answers.filter(col("endpoint") == endpoint).withColumn(
        "_listing", explode(sequence(lit(1), "listings"))
    )
    metadata_col, source_col = (
        ("received_at", "fetched_at") if endpoint == "laps" else ("_season", "season")
    )
    records = parse_records(
        exploded_responses.withColumnRenamed(source_col, metadata_col),
        columns(*declared_schema, *extra_fields),
        metadata_col,
    )
    records = records.select(*map(quoted, records.columns[1:]), metadata_col)
    return (
        records.withColumn("year", col("_season"))
        if endpoint == "meetings"
        else records
    ).drop("_season")


def report_failures(namespace: Namespace, answers: DataFrame) -> None:
    """Write failed responses to the failures table and log their count."""
    failure_count = namespace.replace(
        FAILURES_TABLE, get_failed_responses(answers)
    ).rows
    if failure_count:
        log.error(
            "%d requests failed; see %s.%s",
            failure_count,
            namespace.name,
            FAILURES_TABLE,
        )


def _count_by_endpoint(answers: DataFrame) -> dict[str, tuple[int, int, int]]:
    """Count requests, failures and records per endpoint."""
    listing_count = col("listings")
    totals = answers.groupBy("endpoint").agg(
        F.sum(listing_count),
        F.sum(when(is_valid_response(), 0).otherwise(listing_count)),
        F.sum(coalesce("records", lit(0)) * listing_count),
    )
    return {endpoint: tuple(counts) for endpoint, *counts in totals.collect()}


def _infer_field_types(answers: DataFrame) -> dict[str, dict[str, DataType]]:
    """Infer each endpoint's field types from the distinct field schemas recorded at landing."""
    # Decimal precision and scale are irrelevant here and would inflate the number of distinct nested schemas.
    normalized_schema = regexp_replace("shape", r"DECIMAL\(\d+,\d+\)", "DOUBLE")
    fields = (
        answers.select("endpoint", inline("fields"))
        .groupBy("endpoint", "name")
        .agg(collect_set(normalized_schema))
    )
    field_types = defaultdict(dict)
    for endpoint, name, field_schemas in fields.collect():
        field_types[endpoint][name] = infer_common_type(map(parse_shape, field_schemas))
    return field_types


def bronze_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recorded API into a new namespace and return a load report for the six tables."""
    try:
        load_results = refresh_bronze(
            Namespace.scratch(spark), RecordedApi(DataFolder(spark, data_dir).responses)
        )
    except IngestionFailed as exc:
        load_results = exc.loads
    return create_literal_df(spark, load_results, _LOAD_REPORT_SCHEMA)


def _load_all_columns(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    """Load one table into a new namespace and return it.

    If a failed request blocks the write, return the records from the successful requests without storing them.
    """
    namespace = Namespace.scratch(spark)
    responses = fetch_responses(
        namespace,
        RecordedApi(DataFolder(spark, data_dir).responses),
        endpoints=[endpoint],
    )
    try:
        load_bronze(namespace, responses, [endpoint])
    except IngestionFailed:
        return parse_bronze_records(
            responses, endpoint, _infer_field_types(responses)[endpoint]
        )
    return namespace.table_or_empty(*BRONZE_TABLES[endpoint])


def _load_endpoint(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return _load_all_columns(spark, data_dir, endpoint).select(
        *BRONZE_TABLES[endpoint][1].names
    )


def bronze_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each season's race weekends, with `year` set to the requested season."""
    return _load_endpoint(spark, data_dir, "meetings")


def bronze_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each season's track sessions of every type."""
    return _load_endpoint(spark, data_dir, "sessions")


def bronze_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the roster of every race session."""
    return _load_endpoint(spark, data_dir, "drivers")


def bronze_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lap timing of every race session."""
    return _load_endpoint(spark, data_dir, "laps")


def bronze_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pit stops of every race session."""
    return _load_endpoint(spark, data_dir, "pit")


def bronze_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather readings of every race session."""
    return _load_endpoint(spark, data_dir, "weather")


def bronze_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the laps and extract mini-sector codes and tyre compound from the array and struct columns."""
    laps = _load_all_columns(spark, data_dir, "laps")

    def coerce_column(name: str, target_type: DataType) -> Column:
        """Return the column, cast to `target_type` if its inferred type differs, or null if it is missing."""
        stored_type = laps.schema[name].dataType if name in laps.columns else None
        if stored_type == target_type:
            return col(name)
        if isinstance(stored_type, (ArrayType, StructType)):
            return try_cast_text(to_json(name), target_type)
        return (
            try_cast_text(col(name), target_type)
            if stored_type == STRING
            else lit(None).cast(target_type)
        )

    return laps.select(
        *schemas.LAP_KEY,
        coerce_column("segments", ArrayType(BIGINT)).alias("segments"),
        coerce_column("tyre", columns(compound=STRING))["compound"].alias(
            "tyre_compound"
        ),
    )


def resume_fetching(
    namespace: Namespace, source: ApiSource, seasons: Sequence[int] = SEASONS
) -> DataFrame:
    """Resume an interrupted run, store one response per request, and report any remaining failures."""
    responses = fetch_responses(namespace, source, seasons, resume=True)
    stored_responses = namespace.store(ANSWERS_TABLE, responses, ["endpoint"])
    report_failures(namespace, stored_responses)
    return stored_responses


def ingest_resume(
    spark: SparkSession,
    data_dir: str,
    started_at: datetime = datetime(2026, 1, 5, tzinfo=timezone.utc),
    stopped_at: datetime = datetime(2026, 1, 5, 12, tzinfo=timezone.utc),
) -> DataFrame:
    """Resume the run logged between `started_at` and `stopped_at`, and report which responses were reused."""
    namespace = Namespace.scratch(spark)
    attempts = DataFolder(spark, data_dir).responses
    restore_landing(namespace, attempts, started_at, stopped_at)
    return resume_fetching(namespace, RecordedApi(attempts)).select(
        *REQUEST_KEY, "reused", "response_id", "records"
    )


def check_setup(
    namespace: Namespace, source: ApiSource, season: int = 2024
) -> DataFrame:
    """Return a one-row health check showing whether the API responds and stored meetings are readable."""
    requests = season_requests(source.services(namespace.spark), [season], ["meetings"])
    fetch_metrics = with_verdict(source.fetch(requests, ["meetings"])).agg(
        coalesce(F.sum("records"), lit(0)).alias("meetings_fetched"),
        count_if(~is_valid_response()).alias("failed_requests"),
    )
    stored_count = namespace.table_or_empty(*BRONZE_TABLES["meetings"]).count()
    schema = columns(*fetch_metrics.schema, meetings_stored=BIGINT)
    return create_literal_df(
        namespace.spark, [(*fetch_metrics.first(), stored_count)], schema
    )


def setup_smoke_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a namespace, store the raw meetings in it, and check both the namespace and the API."""
    namespace = Namespace.scratch(spark)
    folder = DataFolder(spark, data_dir)
    namespace.replace("bronze_meetings", folder.meetings)
    return check_setup(namespace, RecordedApi(folder.responses))
