"""Secret detection using regular expressions for known formats and randomness tests for unknown ones.

A generated key is sampled uniformly from the alphabet of its encoding; names, paths and words are not. Every long
token is therefore tested against that null hypothesis. Tokens that test as non-random are discarded, with false
discovery rate control, and the rest are reported. Everything is a column expression, so a scan needs no shuffle
or Python UDF, and also works on streaming DataFrames.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    cbrt,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    lit,
    log,
    position,
    regexp_count,
    regexp_extract,
    replace,
    rlike,
    sequence,
    signum,
    sort_array,
    sqrt,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from lapwright.llm.corpus import text_or_empty
from lapwright.llm.expressions import (
    split_characters,
    let,
    find_match_spans,
    redact_spans,
    total,
    apply_if_nonempty,
    drop_nested_spans,
)

_ASSIGNMENT_PATTERN = r"""(?i)(?=[psta])(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""

# Known secret formats: (regex, capture group containing the secret, minimum length of that group).
BASE_KINDS = {
    "assign": (_ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}

# A token is assigned the first encoding whose alphabet contains all its characters.
ENCODINGS = (
    ("hex", digits + "abcdef"),
    ("hex", digits + "ABCDEF"),
    ("base32", ascii_uppercase + "234567"),
    ("base36", digits + ascii_lowercase),
    ("base36", digits + ascii_uppercase),
    ("base62", digits + ascii_uppercase + ascii_lowercase),
    ("base64", ascii_uppercase + ascii_lowercase + digits + "+/"),
    ("base64url", ascii_uppercase + ascii_lowercase + digits + "-_"),
)

_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_HALVING_LENGTH = 5
_MIN_WEIGHT = 1e-4
_MIN_P_VALUE = 1e-300


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper-tail probability at `z_score` (Abramowitz and Stegun, 26.2.16)."""

    def approximate_tail(z: Column) -> Column:
        t = 1 / (1 + 0.33267 * F.abs(z))
        tail_prob = (
            exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            * t
            * (0.4361836 + t * (-0.1201676 + t * 0.937298))
        )
        return when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z_score, approximate_tail)


def _chi_squared_test(counts: Column, expected_probs: Column, length: Column) -> Column:
    """Return the chi-squared goodness-of-fit p-value, using the Wilson-Hilferty approximation."""
    terms = zip_with(
        counts,
        expected_probs,
        lambda count, prob: F.pow(count - prob * length, 2) / (prob * length),
    )
    dof = F.size(expected_probs) - 1
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(total(terms) / dof) - 1 + variance) / sqrt(variance))


def _symbol_frequency_test(token: Column, alphabet: Column) -> Column:
    """Test whether all symbols of the alphabet are equally frequent in the token."""
    counts = transform(
        split_characters(alphabet),
        lambda symbol: F.length(token) - F.length(replace(token, symbol)),
    )
    return _chi_squared_test(
        counts,
        array_repeat(1 / F.length(alphabet), F.length(alphabet)),
        F.length(token),
    )


def _char_class_frequency_test(token: Column, alphabet: Column) -> Column:
    """Test the digit, uppercase, lowercase and punctuation frequencies, which are informative even for short tokens."""

    def compute_p_value(class_patterns: Column) -> Column:
        counts = transform(class_patterns, lambda pattern: regexp_count(token, pattern))
        expected_probs = transform(
            class_patterns,
            lambda pattern: regexp_count(alphabet, pattern) / F.length(alphabet),
        )
        return let(
            expected_probs,
            lambda probs: _chi_squared_test(counts, probs, F.length(token)),
        )

    return let(
        F.filter(
            lit(["[0-9]", "[A-Z]", "[a-z]", "[+/_-]"]),
            lambda pattern: rlike(alphabet, pattern),
        ),
        compute_p_value,
    )


def _neighbour_test(
    token: Column, alphabet: Column, term_fn: Callable[[Column], Column]
) -> Column:
    """Return the two-sided p-value of `term_fn` summed over the products of adjacent symbols' standardised ranks."""
    size = F.length(alphabet)

    def compute_z_score(token_bytes: Column) -> Column:
        def get_standardised_rank(pos: Column) -> Column:
            rank = position(substr(token_bytes, pos, lit(1)).cast("string"), alphabet)
            return (rank - (size + 1) / 2) / sqrt((size * size - 1) / 12)

        n_pairs = F.length(token_bytes) - 1
        positions = sequence(lit(1), n_pairs)
        return aggregate(
            positions,
            lit(0.0),
            lambda acc, pos: acc
            + term_fn(get_standardised_rank(pos) * get_standardised_rank(pos + 1)),
        ) / sqrt(n_pairs)

    return 2 * _normal_tail(F.abs(let(token.cast("binary"), compute_z_score)))


def _runs_test(token: Column, alphabet: Column) -> Column:
    """Test whether adjacent symbols switch between the lower and upper half of the alphabet half of the time."""
    return _neighbour_test(token, alphabet, signum)


def _serial_correlation_test(token: Column, alphabet: Column) -> Column:
    """Test whether each symbol is uncorrelated with the previous one."""
    return _neighbour_test(token, alphabet, lambda product: product)


def _combine_p_values(p_values: list[Column]) -> Column:
    """Combine p-values using Fisher's method."""
    neg_log_sum = -reduce(add, (log(greatest(p, lit(_MIN_P_VALUE))) for p in p_values))
    exponents = range(len(p_values))
    return let(
        neg_log_sum,
        lambda x: exp(-x)
        * reduce(add, (F.pow(x, k) / math.factorial(k) for k in exponents)),
    )


def score_randomness(token: Column) -> Column:
    """Return a struct of the token's inferred `encoding` and its `p_value` under uniform sampling in that encoding.

    The result is null if the token has fewer than two characters or matches no encoding.
    """

    def match_encoding(name: str, alphabet: str) -> Column:
        is_match = token.rlike(rf"^[{re.escape(alphabet)}]{{2,}}+\z")
        return when(
            is_match, struct(lit(name).alias("name"), lit(alphabet).alias("alphabet"))
        )

    def run_randomness_tests(encoding: Column) -> Column:
        tests = (
            _symbol_frequency_test,
            _char_class_frequency_test,
            _runs_test,
            _serial_correlation_test,
        )
        p_value = _combine_p_values(
            [test(token, encoding["alphabet"]) for test in tests]
        )
        return when(
            encoding.isNotNull(),
            struct(encoding["name"].alias("encoding"), p_value.alias("p_value")),
        )

    return let(
        coalesce(*(match_encoding(*encoding) for encoding in ENCODINGS)),
        run_randomness_tests,
    )


def _build_span(kind: str, match: Column, score: Column | None = None) -> Column:
    score_or_null = (
        lit(None).cast("struct<encoding: string, p_value: double>")
        if score is None
        else score
    )
    return struct(
        lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        lit(kind in BASE_KINDS).alias("base"),
        score_or_null["encoding"].alias("encoding"),
        score_or_null["p_value"].alias("p_value"),
    )


def _find_pattern_spans(text: Column, kind: str) -> Column:
    pattern, group, min_length = BASE_KINDS[kind]
    valid_matches = F.filter(
        find_match_spans(text, pattern),
        lambda match: F.length(regexp_extract(match["value"], pattern, group))
        >= min_length,
    )
    return transform(valid_matches, lambda match: _build_span(kind, match))


def _find_random_tokens(
    text: Column, min_length: int, false_discovery_rate: float
) -> Column:
    """Return spans of the tokens whose randomness is not rejected by a per-text weighted Benjamini-Hochberg procedure."""

    def has_mixed_char_classes(match: Column) -> Column:
        """Check for mixed character classes, to exclude plain words and numbers."""
        return match["value"].rlike("[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]")

    def weight_p_value(span: Column) -> Column:
        """Weight the p-value so that rejecting a longer token takes stronger evidence, as test power grows with length."""
        weight = F.pow(
            0.5, (span["end"] - span["start"] - min_length) / _HALVING_LENGTH
        )
        return span["p_value"] / greatest(weight, lit(_MIN_WEIGHT))

    def apply_benjamini_hochberg(spans: Column) -> Column:
        sorted_p_values = sort_array(transform(spans, weight_p_value))
        rejected_p_values = F.filter(
            sorted_p_values,
            lambda p, i: p <= false_discovery_rate * (i + 1) / F.size(spans),
        )
        threshold = coalesce(array_max(rejected_p_values), lit(-1.0))
        return let(
            threshold,
            lambda cutoff: F.filter(spans, lambda span: weight_p_value(span) > cutoff),
        )

    def score_match(match: Column) -> Column:
        return let(
            score_randomness(replace(match["value"], lit("="))),
            lambda score: _build_span("random", match, score),
        )

    tokens = F.filter(
        find_match_spans(
            text,
            f"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{{min_length},}}+={{0,2}}",
        ),
        has_mixed_char_classes,
    )
    return apply_if_nonempty(
        F.filter(
            transform(tokens, score_match), lambda span: span["p_value"].isNotNull()
        ),
        apply_benjamini_hochberg,
    )


def find_secret_spans(
    text: Column, min_length: int = 20, false_discovery_rate: float = 0.05
) -> Column:
    """Return secret spans, sorted by start, as structs of `kind`, `start`, `end`, `base`, `encoding` and `p_value`.

    All `BASE_KINDS` matches are reported without randomness testing, and may overlap. Tokens of at least `min_length`
    characters that pass the randomness tests are reported with kind `random`, unless nested in another span. The
    expected fraction of a text's rejected tokens that are actually random is at most about `false_discovery_rate`;
    the p-values are approximate.
    """
    pattern_spans = [_find_pattern_spans(text, kind) for kind in BASE_KINDS]
    return drop_nested_spans(
        concat(
            *pattern_spans, _find_random_tokens(text, min_length, false_discovery_rate)
        )
    )


def find_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Add or replace the `secrets` column with the result of `find_secret_spans` on each full text.

    Rows are scanned independently, so duplicate rows and null ids are preserved. A null or empty text has no spans.
    """
    return docs.withColumn(
        "secrets", find_secret_spans(text_or_empty(), min_length, false_discovery_rate)
    )


def redact_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace secrets in `text` with placeholders such as `[ACCESS]`. Nulls and all other columns are unchanged."""
    spans = find_secret_spans(text_or_empty(), min_length, false_discovery_rate)
    return docs.withColumn("text", redact_spans(col("text"), spans))
