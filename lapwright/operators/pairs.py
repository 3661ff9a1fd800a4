"""Generate pairs of members within a group, for results with one row per pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lapwright.operators.joins import lookup_join


def generate_pairs(
    members: DataFrame, keys: Sequence[str], order_by: str, tile_size: int = 256
) -> DataFrame:
    """Return the keys and member structs `a` and `b` for each pair in a group where `a[order_by] < b[order_by]`.

    `members` is read more than once, so it should be materialized. A group of up to `tile_size` rows
    is self-joined directly. A larger one is split into tiles whose combinations go to different tasks,
    so that no task holds more than about two of its tiles and every pair is still produced.
    """
    tile_counts = members.groupBy(*keys).agg(
        ceil(count("*") / tile_size).alias("_tiles")
    )
    tiled = lookup_join(members, tile_counts, keys, "inner")
    member = struct(*(name for name in members.columns if name not in keys))
    tile_id = pmod(xxhash64(member), col("_tiles"))
    all_tile_ids = explode(sequence(lit(0), col("_tiles") - 1))
    left = tiled.select(
        *keys, tile_id.alias("_row"), all_tile_ids.alias("_column"), member.alias("a")
    )
    right = tiled.select(
        *keys, all_tile_ids.alias("_row"), tile_id.alias("_column"), member.alias("b")
    )
    pairs = left.join(right.hint("shuffle_merge"), [*keys, "_row", "_column"])
    return pairs.filter(col("a")[order_by] < col("b")[order_by]).drop("_row", "_column")
