"""Answer natural-language questions by joining them to aggregates of the stored tables.

A question asks for one metric, or for a ranking of drivers, teams or circuits by that metric. It may filter on these
dimensions and on seasons: "What was the best lap of Ada LOVELL at Alpha in 2023 and 2024?", "Top three tracks by
highest average humidity". A question is answered only if every word is recognized; there is no fuzzy matching.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    explode_outer,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lapwright.analysis.facts import DIMENSION_COLUMNS, Facts, build_facts
from lapwright.analysis.wording import METRICS, get_metric_attribute, parse_questions
from lapwright.functions.numbers import mean_from_sum, round_half_up, stddev_from_sums
from lapwright.functions.text import normalize_text
from lapwright.operators.joins import lookup_join
from lapwright.plans.gold import refresh_gold
from lapwright.plans.inputs import RawInputs
from lapwright.plans.silver import refresh_silver
from lapwright.session import materialize, materialize_with_metrics, work_scope
from lapwright.sources.folder import DataFolder
from lapwright.sources.namespace import Namespace

# Labels that may precede an entity name, as in "for team Red".
_DIMENSION_LABEL_PATTERNS = {
    "driver": "driver",
    "team": "team|constructor",
    "circuit": "circuit|track",
}
# Deduplication key for requests. Each distinct request is evaluated once, regardless of how it was phrased.
_REQUEST_COLUMNS = [*DIMENSION_COLUMNS, "ranked", "figure", "period", "descending"]
# Requests with the same key share a candidate group. A non-ranking request has a single candidate.
_CANDIDATE_GROUP_KEY = ["measure", "ranked", *DIMENSION_COLUMNS]
_SUM_COLUMNS = ["events", "count", "sum", "squares"]

# Partition sizing for the request-candidate join. These values do not affect the results.
_REQUESTS_PER_TILE = 64
_CANDIDATES_PER_TILE = 2048
_PAIRS_PER_TASK = 1_000_000


def answer_questions(questions: DataFrame, facts: Facts) -> DataFrame:
    """Answer each `question`, with one row per period, metric and rank. `question_id` must be unique.

    `status` is `answered`, `no_data`, or `not_understood` with any `unknown_words`. `figure`, `seasons` and the three
    dimension columns describe `value`. Rankings include a `position`, with ties broken by name in ascending order.
    """
    names, observed = materialize_with_metrics(
        facts.names, most_words=F.max(size(split("key", " ")))
    )
    parsed = parse_questions(
        _extract_entity_mentions(questions, names, observed["most_words"] or 1)
    )
    requests, observed = materialize_with_metrics(
        _build_requests(parsed), most_places=F.max("places")
    )
    distinct_requests = (
        requests.filter("understood")
        .groupBy(*_REQUEST_COLUMNS)
        .agg(F.max("places").alias("places"))
    )
    results = _evaluate_requests(
        distinct_requests, facts.totals, observed["most_places"] or 0
    )

    in_top_n = col("understood") & (col("position") <= col("places"))
    answers = lookup_join(
        requests, results, _REQUEST_COLUMNS, nulls_match=True, condition=in_top_n
    )
    for dimension, output_column in DIMENSION_COLUMNS.items():
        key = when(col("ranked") == dimension, col("contender")).otherwise(
            col(dimension)
        )
        display_names = names.filter(col("subject") == dimension).drop("subject")
        joined = lookup_join(answers.withColumn("key", key), display_names, ["key"])
        answers = joined.withColumn(output_column, col("spelling")).drop(
            "key", "spelling"
        )

    understood = col("understood")
    status = (
        when(~understood, "not_understood")
        .when(isnull("value"), "no_data")
        .otherwise("answered")
    )
    seasons = when(size("period") == 0, "all").otherwise(array_join("period", ", "))
    return answers.select(
        "question_id",
        "question",
        status.alias("status"),
        nullif("unknown_words", lit("")).alias("unknown_words"),
        when(understood, col("figure")).alias("figure"),
        when(understood, seasons).alias("seasons"),
        when(isnotnull("ranked"), col("position")).alias("position"),
        *DIMENSION_COLUMNS.values(),
        "value",
    )


def _extract_entity_mentions(
    questions: DataFrame, names: DataFrame, max_name_words: int
) -> DataFrame:
    """Add the known entities in each question as `mentions`, and the remaining text as `rest`."""
    tokenized = questions.select(
        "question_id",
        "question",
        split(normalize_text(col("question")), " ").alias("words"),
    )
    first, last = col("first"), col("last")
    ngrams = (
        tokenized.withColumn("first", explode(sequence(lit(0), size("words") - 1)))
        .withColumn(
            "last",
            explode(sequence(first, least(first + max_name_words, size("words")) - 1)),
        )
        .withColumn(
            "key", array_join(F.slice("words", first + 1, last - first + 1), " ")
        )
    )
    matches = lookup_join(ngrams, names, ["key"], "inner").groupBy("question_id")
    matches_by_question = matches.agg(
        collect_list(struct(first, last, "subject", "key")).alias("found")
    )

    def is_longest_match(mention: Column) -> Column:
        def contains_mention(other: Column) -> Column:
            is_longer = (
                other["last"] - other["first"] > mention["last"] - mention["first"]
            )
            return (
                is_longer
                & (other["first"] <= mention["first"])
                & (mention["last"] <= other["last"])
            )

        return ~exists("found", contains_mention)

    def mask_entity_word(word: Column, index: Column) -> Column:
        def covers_word(mention: Column) -> Column:
            label_matches = (
                (mention["subject"] == dimension) & word.rlike(f"^({pattern})$")
                for dimension, pattern in _DIMENSION_LABEL_PATTERNS.items()
            )
            return index.between(mention["first"], mention["last"]) | (
                (index == mention["first"] - 1) & reduce(or_, label_matches)
            )

        return when(exists("mentions", covers_word), "").otherwise(word)

    mentions = coalesce(F.filter("found", is_longest_match), array())
    with_mentions = tokenized.join(
        matches_by_question, "question_id", "left"
    ).withColumn("mentions", mentions)
    return with_mentions.withColumn(
        "rest", array_join(transform("words", mask_entity_word), " ")
    ).drop("words", "found")


def _build_requests(parsed: DataFrame) -> DataFrame:
    """Explode questions into one row per combination of entities, period and metric, or one row if not understood."""

    def get_entity_keys(dimension: Column | str) -> Column:
        return array_distinct(
            F.filter("mentions", lambda mention: mention["subject"] == dimension)["key"]
        )

    combines_entities = col("together") & (
        greatest(*(size(get_entity_keys(dimension)) for dimension in DIMENSION_COLUMNS))
        > 1
    )
    filters_ranked_dimension = size(get_entity_keys(col("ranked"))) > 0
    understood = (
        col("coherent")
        & (col("unknown_words") == "")
        & ~combines_entities
        & ~filters_ranked_dimension
    )
    metrics = when(col("wants_all"), lit(list(METRICS))).otherwise(array("figure"))
    values_by_column = {
        **{dimension: get_entity_keys(dimension) for dimension in DIMENSION_COLUMNS},
        "period": col("periods"),
        "figure": metrics,
    }
    requests = parsed.withColumn("understood", understood)
    for name, values in values_by_column.items():
        requests = requests.withColumn(
            name, explode_outer(when(col("understood"), values))
        )
    return requests.select(
        "question_id",
        "question",
        "understood",
        "unknown_words",
        "places",
        *_REQUEST_COLUMNS,
    )


def _evaluate_requests(
    requests: DataFrame, totals: DataFrame, max_top_n: int
) -> DataFrame:
    """Compute each request's `value`. Rankings return the top `places` rows, each with a `contender` and `position`.

    The global top N is a subset of the per-tile top N rows, so each tile is filtered before the final shuffle.
    """
    batched_requests = materialize(_assign_request_batches(requests))
    pairs = _join_candidates_by_tile(
        batched_requests, materialize(_get_candidates(batched_requests, totals))
    )
    # A generator expression makes Spark aggregate the seasons once instead of once per reference to a total.
    summed = pairs.select("*", inline(array(_sum_period_totals())))

    statistic = col("statistic")
    count = col("count")
    total = col("sum")
    value = (
        when(statistic == "events", col("events"))
        .when(statistic == "least", col("least"))
        .when(statistic == "mean", mean_from_sum(total, count))
        .otherwise(stddev_from_sums(total, col("squares"), count))
    )
    sort_key = when(col("descending"), -col("value")).otherwise(col("value"))
    values = (
        summed.withColumn("value", round_half_up(value, 3))
        .dropna(subset="value")
        .withColumn("merit", sort_key)
    )

    def get_top_n(df: DataFrame, *partition_columns: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_columns).orderBy("merit", "contender")
        )
        # A literal limit enables Spark's window group limit optimization, which avoids ranking the whole group.
        return (
            df.withColumn("position", rank)
            .filter(col("position") <= max_top_n)
            .filter("position <= places")
        )

    top_n = get_top_n(get_top_n(values, "request", "batch", "tile"), "request")
    results = top_n.select("request", "contender", "value", "position")
    return results.join(
        batched_requests.select("request", *_REQUEST_COLUMNS), "request"
    ).drop("request")


def _assign_request_batches(requests: DataFrame) -> DataFrame:
    """Assign a unique `request` ID, and a `batch` ID that batches requests within the same candidate group."""
    enriched = requests.withColumns(
        {name: get_metric_attribute(name) for name in ("measure", "statistic")}
    )
    row_index = (
        row_number().over(
            Window.partitionBy(*_CANDIDATE_GROUP_KEY).orderBy(
                "figure", "period", "descending"
            )
        )
        - 1
    )
    numbered = enriched.withColumn("batch", floor(row_index / _REQUESTS_PER_TILE))
    numbered = numbered.withColumn("request", monotonically_increasing_id())
    return numbered.withColumn(
        "batch",
        F.min("request").over(Window.partitionBy(*_CANDIDATE_GROUP_KEY, "batch")),
    )


def _get_candidates(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """Return one row per `contender` in each requested candidate group, with its per-season totals in `seasons`."""
    # Each totals row serves a direct lookup, plus a ranking on each dimension with the other dimensions fixed.
    exploded = totals.withColumn("ranked", explode(lit([None, *DIMENSION_COLUMNS])))
    is_ranked = {
        dimension: col("ranked").eqNullSafe(dimension)
        for dimension in DIMENSION_COLUMNS
    }
    candidate = coalesce(
        *(when(is_ranked[dimension], col(dimension)) for dimension in DIMENSION_COLUMNS)
    )
    fixed_dimensions = {
        dimension: when(~is_ranked[dimension], col(dimension))
        for dimension in DIMENSION_COLUMNS
    }
    candidates = exploded.withColumns(
        {"contender": candidate, **fixed_dimensions}
    ).filter("ranked IS NULL OR contender != ''")

    requested = lookup_join(
        candidates,
        requests.select(*_CANDIDATE_GROUP_KEY).distinct(),
        _CANDIDATE_GROUP_KEY,
        "left_semi",
        nulls_match=True,
    )
    seasons = sort_array(collect_list(struct("year", *_SUM_COLUMNS, "least")))
    return requested.groupBy(*_CANDIDATE_GROUP_KEY, "contender").agg(
        seasons.alias("seasons")
    )


def _join_candidates_by_tile(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each request to its group's candidates that have a season in its period, partitioned by `batch` and `tile`.

    The join output is far larger than its inputs, but Spark sizes tasks by input. The pairs are therefore counted
    up front, so that a larger output increases the partition count instead of the partition size.
    """
    group_sizes = candidates.groupBy(*_CANDIDATE_GROUP_KEY).agg(
        F.count("*").alias("contenders")
    )
    batches = requests.groupBy(*_CANDIDATE_GROUP_KEY, "batch").agg(
        F.count("*").alias("requests")
    )
    batch_sizes = lookup_join(
        batches, group_sizes, _CANDIDATE_GROUP_KEY, "inner", nulls_match=True
    )
    batch_sizes, observed = materialize_with_metrics(
        batch_sizes, pairs=F.sum(col("requests") * col("contenders"))
    )
    num_partitions = (
        requests.sparkSession.sparkContext.defaultParallelism
        + (observed["pairs"] or 0) // _PAIRS_PER_TASK
    )

    tile_counts = batch_sizes.select(
        *_CANDIDATE_GROUP_KEY,
        "batch",
        ceil(col("contenders") / _CANDIDATES_PER_TILE).alias("tiles"),
    )
    tiled_candidates = lookup_join(
        candidates, tile_counts, _CANDIDATE_GROUP_KEY, "inner", nulls_match=True
    )
    tiled_candidates = tiled_candidates.select(
        "batch",
        pmod(xxhash64("contender"), "tiles").alias("tile"),
        "contender",
        "seasons",
    )
    tiled_requests = requests.join(tile_counts.select("batch", "tiles"), "batch")
    tiled_requests = tiled_requests.withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )

    join_keys = ["batch", "tile"]
    pairs = tiled_candidates.repartition(num_partitions, *join_keys).join(
        tiled_requests.repartition(num_partitions, *join_keys), join_keys
    )
    return pairs.filter(
        (size("period") == 0) | arrays_overlap("period", "seasons.year")
    )


def _sum_period_totals() -> Column:
    """Aggregate the totals of the `seasons` in `period`. A total is null if none of those seasons has a value."""

    def is_in_period(season: Column) -> Column:
        return (size("period") == 0) | array_contains("period", season["year"])

    def merge_totals(acc: Column, season: Column) -> Column:
        sums = (
            coalesce(acc[name] + season[name], acc[name], season[name]).alias(name)
            for name in _SUM_COLUMNS
        )
        return struct(*sums, least(acc["least"], season["least"]).alias("least"))

    initial_totals = struct(
        *(lit(None).cast("double").alias(name) for name in [*_SUM_COLUMNS, "least"])
    )
    return aggregate(F.filter("seasons", is_in_period), initial_totals, merge_totals)


@work_scope()
def self_service_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver and gold, then answer each of the analysts' questions from them or say why it has no answer."""
    namespace = Namespace.scratch(spark)
    data = DataFolder(spark, data_dir)
    raw = RawInputs.from_folder(data)
    refresh_silver(namespace, raw)
    refresh_gold(namespace, raw)
    return namespace.store(
        "answers",
        answer_questions(data.read("analyst_questions"), build_facts(namespace, raw)),
    )
