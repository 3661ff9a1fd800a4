"""Document fingerprinting with a homomorphic multiset hash over paragraphs.

Each paragraph is hashed to a high-dimensional vector, and a fingerprint is the sum of those vectors modulo a power of
two (Bellare and Micciancio, "A New Paradigm for Collision-free Hashing", 1997). The hash is order-independent and
incremental: inserting or deleting a paragraph adds or subtracts its vector, without reading the rest of the text.

Vector components are much smaller than the modulus, so a fingerprint is also a random projection: dot products
estimate how many paragraphs two texts share. It resists accidental collisions but is not cryptographically secure.
The implementation uses only column expressions and DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    greatest,
    lead,
    lit,
    lower,
    lpad,
    md5,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
    split,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from lapwright.llm.corpus import (
    select_id_and_text,
    get_shuffle_partitions,
    text_or_empty,
)
from lapwright.llm.expressions import let, total

LANES = 128
_LANE_BITS, _ENTRY_BITS = 32, 16
_SLICES_PER_PARTITION = 8


def _wrap_lane(lane: Column) -> Column:
    """Wrap a lane value modulo 2 ** `_LANE_BITS` into the signed range."""
    return shiftright(shiftleft(lane, 64 - _LANE_BITS), 64 - _LANE_BITS)


def split_paragraphs(text: Column) -> Column:
    """Split text into its non-empty lines."""
    return array_remove(split(text, "\n"), "")


def fingerprint(text: Column, lanes: int = LANES) -> Column:
    """Compute a text's fingerprint as an array of `lanes` integers. Text with no paragraphs yields all zeros."""

    def hash_lane(digest: Column, lane: Column) -> Column:
        # Force odd values: they are symmetric around zero, and it takes 2 ** 32 copies of a paragraph to cancel out.
        return shiftright(xxhash64(digest, lane), 64 - _ENTRY_BITS).bitwiseOR(1)

    def sum_lane(digests: Column, lane: Column) -> Column:
        return _wrap_lane(
            aggregate(
                digests,
                lit(0).cast("long"),
                lambda acc, digest: acc + hash_lane(digest, lane),
            )
        )

    return let(
        transform(split_paragraphs(text), lambda paragraph: unhex(md5(paragraph))),
        lambda digests: transform(
            sequence(lit(1), lit(lanes)), lambda lane: sum_lane(digests, lane)
        ),
    )


def inserted(base: Column, delta: Column) -> Column:
    """Add `delta`, the fingerprint of the inserted paragraphs, to the fingerprint `base`."""
    return zip_with(base, delta, lambda x, y: _wrap_lane(x + y))


def subtract_fingerprint(base: Column, delta: Column) -> Column:
    """Subtract `delta`, the fingerprint of the deleted paragraphs, from the fingerprint `base`."""
    return zip_with(base, delta, lambda x, y: _wrap_lane(x - y))


def tanimoto_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs shared by two fingerprints, from 0 to 1.

    This is the Tanimoto coefficient of the vectors. It is exactly 1 if and only if the fingerprints are equal, and
    within about 0.05 of 0 for unrelated 128-lane fingerprints.
    """
    dot_product = total(zip_with(left, right, lambda x, y: x.cast("double") * y))
    squared_distance = total(
        zip_with(left, right, lambda x, y: (x - y).cast("double") * (x - y))
    )
    similarity = let(
        greatest(dot_product, lit(0.0)),
        lambda overlap: overlap / (overlap + squared_distance),
    )
    return when(left == right, 1.0).otherwise(similarity)


def fingerprint_to_hex(vector: Column) -> Column:
    """Format a fingerprint as a lowercase hex string, with eight digits per lane."""
    hex_lanes = transform(
        vector,
        lambda lane: lpad(
            F.hex(lane.bitwiseAND(2**_LANE_BITS - 1)), _LANE_BITS // 4, "0"
        ),
    )
    return lower(array_join(hex_lanes, ""))


def with_fingerprints(docs: DataFrame, lanes: int = LANES) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from each full text.

    Rows are hashed independently, so duplicates and null document ids are preserved. Null text is treated as empty.
    """
    return docs.withColumn("fingerprint", fingerprint(text_or_empty(), lanes))


def replace_suffixes(
    docs: DataFrame, length: Column, replacement: Column, lanes: int = LANES
) -> DataFrame:
    """Add `edited_text`, with the last `length` code points replaced by `replacement`, and its `edited_fingerprint`.

    `docs` must have a `fingerprint` column. Only the affected paragraphs are rehashed. A null `length` removes
    nothing, and a null `replacement` appends nothing.
    """
    text = text_or_empty()
    new_suffix = coalesce(replacement, lit(""))
    prefix = F.left(text, F.length(text) - coalesce(length, lit(0)))

    def update_fingerprint(paragraph_prefix: Column) -> Column:
        old_tail = concat(paragraph_prefix, F.right(text, coalesce(length, lit(0))))
        new_tail = concat(paragraph_prefix, new_suffix)
        return inserted(
            subtract_fingerprint(col("fingerprint"), fingerprint(old_tail, lanes)),
            fingerprint(new_tail, lanes),
        )

    return docs.withColumns(
        {
            "edited_text": concat(prefix, new_suffix),
            "edited_fingerprint": let(
                substring_index(prefix, "\n", -1), update_fingerprint
            ),
        }
    )


def pair_adjacent_fingerprints(docs: DataFrame, lanes: int = LANES) -> DataFrame:
    """Return `doc_id`, `text` and `fingerprint`, plus `next_text` and `next_fingerprint` from the following row.

    Rows are ordered by id (nulls first), then by text, and the last wraps around to the first. Null text is treated as
    empty. Ids are range-partitioned into balanced slices, and each slice gets a copy of the next slice's first row,
    so text is shuffled only once and each task processes only its own slices.
    """
    keyed_df = select_id_and_text(docs).withColumn(
        "place", coalesce("doc_id", lit(-(2**63)))
    )
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    ranges_df = (
        keyed_df.select("place")
        .repartitionByRange(num_slices, "place")
        .withColumn("range", spark_partition_id())
    )
    lower_bounds = sorted(
        min_key for _, min_key in ranges_df.groupBy("range").min("place").collect()
    ) or [0]

    bounds_col = from_json(lit(str(lower_bounds)), "array<long>")
    slice_index = aggregate(
        lit([1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))]),
        lit(0),
        lambda low, step: when(
            get(bounds_col, low + step) <= col("place"), low + step
        ).otherwise(low),
    )
    copy_flags = when(
        get(bounds_col, "slice") == col("place"), lit([False, True])
    ).otherwise(lit([False]))
    partitioned_df = (
        keyed_df.withColumn("slice", slice_index)
        .withColumn("is_copy", explode(copy_flags))
        .withColumn(
            "slice",
            pmod(col("slice") - col("is_copy").cast("int"), lit(len(lower_bounds))),
        )
        .repartition("slice")
    )
    slice_window = Window.partitionBy("slice").orderBy("is_copy", "place", "text")
    lead_columns = {
        f"next_{name}": lead(name).over(slice_window)
        for name in ("text", "fingerprint")
    }
    paired_df = (
        with_fingerprints(partitioned_df, lanes)
        .withColumns(lead_columns)
        .filter(~col("is_copy"))
    )
    return paired_df.select("doc_id", "text", "fingerprint", *lead_columns)
