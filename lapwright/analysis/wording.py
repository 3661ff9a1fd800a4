"""Question vocabulary and parser: map phrases to metrics, seasons and rankings.

Parsing uses pattern matching rather than a grammar. Each matched phrase is removed from the question, and any
remaining words other than stop words are reported as unknown.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    flatten,
    get,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    transform,
    trim,
    try_element_at,
    when,
)


class Metric(NamedTuple):
    """A `statistic` computed over a fact `measure`, with a regex matching the phrases that request it."""

    measure: str
    statistic: str
    phrases: str


_MEAN = "(average|mean)"
_BEST = "(best|fastest|quickest|shortest)"
_STOP = "(pit )?stop"


def _build_count_pattern(noun: str) -> str:
    return f"(total )?((number of |how many )?{noun}s|{noun} count)"


def _build_stddev_pattern(noun: str) -> str:
    stddev_terms = "(standard deviation|spread|consistency)"
    return f"{noun}( time| duration)? {stddev_terms}|{stddev_terms} (of |in )?(the )?{noun}( time| duration)?s?"


def _build_sector_metric(number: int, ordinal: str) -> Metric:
    return Metric(
        f"sector_{number}",
        "mean",
        f"{_MEAN} (sector {number}|{ordinal} sector)( times?)?",
    )


# Order matters: the first matching metric is used, so longer phrases come first.
METRICS = {
    "pit stop deviation": Metric("stop", "deviation", _build_stddev_pattern(_STOP)),
    "lap time deviation": Metric(
        "lap", "deviation", f"{_build_stddev_pattern('lap')}|consistency"
    ),
    "average pit stop time": Metric(
        "stop",
        "mean",
        f"{_MEAN} {_STOP}( time| duration)?s?|(?<=fastest |slowest ){_STOP}s",
    ),
    "best pit stop time": Metric(
        "stop", "least", f"{_BEST} {_STOP}( times?| duration)?"
    ),
    "pit stops": Metric("stop", "events", _build_count_pattern(_STOP)),
    "average sector 1 time": _build_sector_metric(1, "first"),
    "average sector 2 time": _build_sector_metric(2, "second"),
    "average sector 3 time": _build_sector_metric(3, "third"),
    "average lap time": Metric(
        "lap", "mean", f"{_MEAN} lap( times?)?|({_MEAN} )?(race )?pace"
    ),
    "best lap time": Metric("lap", "least", f"{_BEST} lap( times?)?|lap record"),
    "pit-out laps": Metric("out_lap", "events", _build_count_pattern("(pit )?out lap")),
    "laps": Metric("lap", "events", _build_count_pattern("lap")),
    "wet races": Metric(
        "wet_race", "events", f"{_build_count_pattern('wet race')}|it rain(ed)?"
    ),
    "races": Metric("race", "events", _build_count_pattern("(race|start)")),
    "average air temperature": Metric("air", "mean", f"{_MEAN} air temperatures?"),
    "average track temperature": Metric(
        "track", "mean", f"{_MEAN} track temperatures?"
    ),
    "average humidity": Metric("humidity", "mean", f"{_MEAN} humidity"),
    "average wind speed": Metric("wind", "mean", f"{_MEAN} wind( speeds?)?"),
}

_PHRASE_REWRITES = {
    "most consistent": "lowest consistency",
    "least consistent": "highest consistency",
    "hottest|warmest": "highest average air temperature",
    "coldest|coolest": "lowest average air temperature",
    "windiest": "highest average wind speed",
    "most humid": "highest average humidity",
    "(in|over|across) all (seasons|years)|of all time": "",
}
_RANK_DIMENSION_PATTERNS = {
    "driver": "who|drivers?",
    "team": "teams?|constructors?|crews?",
    "circuit": "where|circuits?|tracks?",
}
# Superlatives set the sort direction. Speed terms apply only to times, and quantity terms only to counts.
_SUPERLATIVE_PATTERNS = {
    "lowest": "lowest|smallest",
    "highest": "highest|greatest|largest",
    "fastest": "fastest|quickest|best|shortest",
    "slowest": "slowest|worst|longest",
    "fewest": "fewest|least",
    "most": "most",
}
_NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve".split()
_DEFAULT_TOP_N = 10
_YEAR_PATTERN = r"((?:19|20)\d\d)"
_YEAR_RANGE_PATTERN = rf"(?:from|between(?= \d+ and)) {_YEAR_PATTERN} (?:through|to|until|(?<=between \d{{4}} )and) {_YEAR_PATTERN}"
_COMBINED_PERIOD_PATTERN = "combined|together|overall|in total"
_STOP_WORDS = (
    "what which was were is are did do does had has have the a of for in at on by with and during s season seasons "
    "show tell give list name me us please quick question while driving enter complete make drive set start"
)


def _with_word_boundaries(pattern: str) -> str:
    return f"(?<![^ ])(?:{pattern})(?![^ ])"


def _remove_phrases(pattern: str) -> Column:
    return regexp_replace("rest", _with_word_boundaries(pattern), "")


def _extract_first_match(
    questions: DataFrame, output_column: str, patterns: Mapping[str, str]
) -> DataFrame:
    """Set `output_column` to the first label whose pattern matches `rest`, and remove its matches from `rest`."""
    matches = {
        label: col("rest").rlike(_with_word_boundaries(pattern))
        for label, pattern in patterns.items()
    }
    parsed = questions.withColumn(
        output_column,
        coalesce(*(when(is_match, label) for label, is_match in matches.items())),
    )
    remainders = [
        when(col(output_column) == label, _remove_phrases(pattern))
        for label, pattern in patterns.items()
    ]
    return parsed.withColumn("rest", coalesce(*remainders, "rest"))


def get_metric_attribute(attribute: str) -> Column:
    """Look up the `measure` or `statistic` of the metric named in the `figure` column."""
    values = [getattr(metric, attribute) for metric in METRICS.values()]
    return try_element_at(map_from_arrays(lit(list(METRICS)), lit(values)), "figure")


def parse_questions(questions: DataFrame) -> DataFrame:
    """Parse `rest`, the normalized question text without entity names, and add the following columns.

    - `figure`: a key of `METRICS`, or null; `wants_all` is true if the question says "about" with no metric;
    - `periods`: lists of seasons, each answered separately. An empty list means all seasons;
    - `ranked`: the dimension to rank, or null, with the limit in `places` and the sort direction in `descending`;
    - `unknown_words`, and `coherent`, which is false if the recognized phrases do not form a valid request.
    """
    remaining_text, metric, superlative, rank_dimension = map(
        col, ("rest", "figure", "end", "ranked")
    )
    rewritten = reduce(
        lambda text, rule: regexp_replace(
            text, _with_word_boundaries(rule[0]), rule[1]
        ),
        _PHRASE_REWRITES.items(),
        remaining_text,
    )
    parsed = _parse_periods(questions.withColumn("rest", rewritten))
    parsed = _extract_first_match(
        parsed,
        "figure",
        {name: definition.phrases for name, definition in METRICS.items()},
    )

    number_pattern = f"[1-9][0-9]{{0,8}}|{'|'.join(_NUMBER_WORDS)}"
    parsed = parsed.withColumns(
        {
            "numbers": regexp_extract_all(
                remaining_text, lit(_with_word_boundaries(number_pattern)), 0
            ),
            "plural": remaining_text.rlike(
                _with_word_boundaries("(driver|team|constructor|crew|circuit|track)s")
            ),
            "top": remaining_text.rlike(_with_word_boundaries("top")),
            "wants_all": metric.isNull()
            & remaining_text.rlike(_with_word_boundaries("about")),
            "rest": _remove_phrases(f"{number_pattern}|top|about"),
        }
    )
    parsed = _extract_first_match(
        _extract_first_match(parsed, "ranked", _RANK_DIMENSION_PATTERNS),
        "end",
        _SUPERLATIVE_PATTERNS,
    )
    ranks_by_speed = superlative.isin("fastest", "slowest")
    parsed = parsed.withColumn(
        "figure", coalesce(metric, when(ranks_by_speed, "average lap time"))
    )

    is_count, is_min = (
        get_metric_attribute("statistic") == statistic
        for statistic in ("events", "least")
    )
    is_time = ~is_count & get_metric_attribute("measure").rlike("^(lap|stop|sector)")
    has_valid_ordering = (
        when(superlative.isNull(), is_min | (col("top") & (is_count | is_time)))
        .when(ranks_by_speed, is_time)
        .when(superlative.isin("fewest", "most"), is_count)
        .otherwise(metric.isNotNull())
    )
    has_no_ranking_terms = superlative.isNull() & ~col("top") & (size("numbers") == 0)
    is_valid = when(
        rank_dimension.isNull(),
        has_no_ranking_terms & (metric.isNotNull() | col("wants_all")),
    ).otherwise(has_valid_ordering & (size("numbers") <= 1))
    requested_limit = get("numbers", 0)
    default_limit = when(col("plural"), _DEFAULT_TOP_N).otherwise(1)
    return parsed.withColumns(
        {
            "places": coalesce(
                requested_limit.try_cast("long"),
                array_position(lit(_NUMBER_WORDS), requested_limit),
                default_limit,
            ),
            "descending": coalesce(
                superlative.isin("highest", "slowest", "most"), is_count, lit(False)
            ),
            "unknown_words": trim(
                regexp_replace(
                    _remove_phrases(_STOP_WORDS.replace(" ", "|")), " +", " "
                )
            ),
            "coherent": is_valid.eqNullSafe(True),
        }
    ).drop("rest", "numbers", "plural", "top", "end")


def _parse_periods(questions: DataFrame) -> DataFrame:
    """Parse seasons into `periods`: one for a range and one per listed season, unless the question combines them."""
    start_year, end_year = (
        regexp_extract(
            "rest", _with_word_boundaries(_YEAR_RANGE_PATTERN), group
        ).try_cast("long")
        for group in (1, 2)
    )
    # Remove only the first range, so that a second one leaves unknown words and the question is rejected.
    with_range = questions.withColumns(
        {
            "range": sequence(start_year, end_year),
            "rest": regexp_replace(
                "rest", f"^(.*?){_with_word_boundaries(_YEAR_RANGE_PATTERN)}", "$1"
            ),
        }
    )
    listed_years = regexp_extract_all(
        "rest", lit(_with_word_boundaries(_YEAR_PATTERN)), 1
    ).cast("array<long>")
    separate_periods = array_compact(
        array_append(
            transform(listed_years, lambda year: array(year)), sort_array("range")
        )
    )
    parsed = with_range.withColumns(
        {
            "periods": separate_periods,
            "together": col("rest").rlike(
                _with_word_boundaries(_COMBINED_PERIOD_PATTERN)
            ),
        }
    )
    combined_period = array(sort_array(array_distinct(flatten("periods"))))
    periods = when(col("together") | (size("periods") == 0), combined_period).otherwise(
        array_distinct("periods")
    )
    return parsed.withColumns(
        {
            "periods": periods,
            "rest": _remove_phrases(f"{_YEAR_PATTERN}|{_COMBINED_PERIOD_PATTERN}"),
        }
    ).drop("range")
