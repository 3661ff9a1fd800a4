"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Pieces are sorted by length and assigned round-robin to shards of bounded size, so each shard has the same length
distribution as the corpus and packs almost as tightly. Each shard is optimized on several islands of a grouping
genetic algorithm, with one shuffle group per island. Between epochs, each island's best packing migrates to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from lapwright.llm.arrays import (
    TextArray,
    expand_ranges,
    lengths_to_offsets,
    offsets_to_parent_indices,
    iter_text_chunks,
)
from lapwright.llm.corpus import select_id_and_text, get_shuffle_partitions, store
from lapwright.llm.genetic import Island
from lapwright.llm.pretokens import ENCODE_CHUNK_BYTES, BatchEncoder, ByteLevelTokenizer
from lapwright.operators.running import position, with_running_columns
from lapwright.session import work_scope


@dataclass(frozen=True)
class Evolution:
    """Genetic algorithm settings. Each of a shard's `islands` runs `epochs` epochs of `generations` generations."""

    shard_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    generations: int = 30
    population: int = 6
    seed: int = 0


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: ByteLevelTokenizer, end_id: int, max_length: int = 1024
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of `max_length`; only the first may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and `ids` as
    little-endian 32-bit integers. A null or empty text yields one piece containing only `end_id`. Duplicate rows and
    rows with null ids each get their own pieces. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(tokenizer.encoder(), list(tokenizer.special))
        for rows, texts in iter_text_chunks(batches, ENCODE_CHUNK_BYTES):
            token_ids, offsets = encoder(texts)
            full_piece_counts, remainders = np.divmod(np.diff(offsets), max_length)
            row_indices = offsets_to_parent_indices(
                lengths_to_offsets(full_piece_counts + 1)
            )
            piece_indices = expand_ranges(
                np.zeros_like(remainders), full_piece_counts + 1
            )
            lengths = np.where(
                piece_indices == 0, remainders[row_indices] + 1, max_length
            )
            terminated_ids = np.insert(token_ids, offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": remainders[row_indices]
                    + 1
                    + piece_indices * max_length
                    - lengths,
                    "length": lengths,
                    "ids": TextArray(
                        terminated_ids.view(np.uint8), 4 * lengths_to_offsets(lengths)
                    ).to_arrow(),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, max_length: int = 1024, evolution: Evolution = Evolution()
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, packing pieces contiguously into sequences of `max_length`.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `max_length`; any other length raises `ValueError`.
    Existing `sequence_id` and `offset` columns are replaced and all others are preserved. Duplicate rows are packed
    like any others. No shard uses more sequences than best-fit decreasing would, and the result does not depend on
    partitioning.
    """
    length = col("length")
    with work_scope() as keep:
        with_row_struct, metrics = store(
            pieces.select("doc_id", "piece", "length", struct("*").alias("whole")),
            full=count_if(length == max_length),
            partial=count_if(length.between(1, max_length - 1)),
        )
        if metrics["full"] + metrics["partial"] < metrics["rows"]:
            raise ValueError(f"Every piece needs a length from 1 to {max_length}")
        num_full = metrics["full"]
        num_shards = max(ceil(metrics["partial"] / evolution.shard_pieces), 1)

        # Full-length pieces sort first and get negative item indices. Each already fills a sequence.
        ranked = with_running_columns(
            with_row_struct, [], [length.desc(), "doc_id", "piece"], rank=position()
        )
        items = ranked.select(
            "length", "whole", (col("rank") - 1 - num_full).alias("item")
        )
        full_pieces = items.filter("item < 0").selectExpr(
            "whole", f"item + {num_full} AS sequence_id", "0L AS offset"
        )

        partial_pieces = items.filter("item >= 0")
        assignments = _assign_bins_and_offsets(
            _find_best_packings(partial_pieces, num_shards, max_length, evolution),
            num_shards,
        )
        packed_pieces = partial_pieces.join(assignments, "item").selectExpr(
            "whole", f"bin + {num_full} AS sequence_id", "offset"
        )

        added_cols = ["sequence_id", "offset"]
        passthrough_cols = [
            col("whole")[name].alias(name)
            for name in pieces.columns
            if name.lower() not in added_cols
        ]
        return keep(
            store(
                full_pieces.union(packed_pieces).select(*passthrough_cols, *added_cols)
            )[0]
        )


def build_packed_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per `sequence_id`, with concatenated `ids` plus `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _find_best_packings(
    items: DataFrame, num_shards: int, capacity: int, evolution: Evolution
) -> DataFrame:
    """Return each `shard` with its item `lengths` in descending order and the best `packing` across its islands."""
    lengths = sort_array(collect_list(col("length").cast("long")), asc=False)
    shard_lengths = items.groupBy((col("item") % num_shards).alias("shard")).agg(
        lengths.alias("lengths")
    )
    population = shard_lengths.withColumn(
        "island", explode(sequence(lit(0), lit(evolution.islands - 1)))
    )
    # Islands are small but CPU-intensive, so set the partition count explicitly instead of relying on data size.
    num_partitions = min(
        num_shards * evolution.islands, get_shuffle_partitions(items.sparkSession)
    )
    for epoch in range(evolution.epochs):
        population = _evolve_population(
            population.repartition(num_partitions, "shard", "island"),
            epoch,
            capacity,
            evolution,
        )
    best = F.min(struct("cost", "packing", "lengths")).alias("best")
    return (
        population.filter("migrant")
        .groupBy("shard")
        .agg(best)
        .select("shard", "best.lengths", "best.packing")
    )


def _evolve_population(
    population: DataFrame, epoch: int, capacity: int, evolution: Evolution
) -> DataFrame:
    """Evolve each island for one epoch and copy its best packing to the next island as a `migrant`."""

    def evolve_island(island_rows: pa.Table) -> pa.Table:
        shard_id = island_rows["shard"][0].as_py()
        island_id = island_rows["island"][0].as_py()
        lengths = island_rows["lengths"][0].values.to_numpy()
        island = Island(lengths, capacity, [evolution.seed, shard_id, island_id, epoch])
        parents = (
            [packing.values.to_numpy() for packing in island_rows["packing"]]
            if epoch
            else island.founders()
        )
        fittest = island.evolve(parents, evolution.population, evolution.generations)
        packings = [fittest[0], *fittest]
        return pa.table(
            {
                "shard": [shard_id] * len(packings),
                "island": [(island_id + 1) % evolution.islands]
                + [island_id] * len(fittest),
                "migrant": [True] + [False] * len(fittest),
                "cost": [island.cost(packing) for packing in packings],
                "lengths": [lengths] * len(packings),
                "packing": packings,
            }
        )

    schema = "shard long, island long, migrant boolean, cost array<long>, lengths array<long>, packing array<long>"
    return population.groupBy("shard", "island").applyInArrow(evolve_island, schema)


def _assign_bins_and_offsets(best_packings: DataFrame, num_shards: int) -> DataFrame:
    """Return each `item` with its `bin` id, unique across shards, and its `offset` within that bin."""
    entries = best_packings.select(
        "shard", posexplode(arrays_zip("lengths", "packing")).alias("turn", "entry")
    )
    item_id, bin_id = (
        col(name).cast("long") * num_shards + col("shard")
        for name in ("turn", "entry.packing")
    )
    length = col("entry.lengths")
    offset = (
        F.sum(length).over(Window.partitionBy("shard", "entry.packing").orderBy("turn"))
        - length
    )
    return entries.select(
        item_id.alias("item"), bin_id.alias("bin"), offset.alias("offset")
    )
