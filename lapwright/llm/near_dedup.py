"""Near-duplicate document detection using MinHash LSH and star-graph candidate edges.

1. Documents with identical shingle sets are linked to the one with the lowest id, which represents them from then on.
2. Each bucket forms a star graph centred on its lowest id, giving one edge per member instead of all pairs. Edges are
   verified against the full shingle sets, then grouped into connected components.
3. A star misses an edge when two members are similar to each other but not to the centre. This only matters in
   buckets whose non-centre members still span several components. Members with too little shingle overlap with the
   union of the other components are pruned. Each remaining member outside the largest component becomes the centre
   of another star. These are searched in tiles of bounded size, and only the edges found are emitted as rows.

As a result, any two documents that share a bucket and meet the similarity threshold end up in the same component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from lapwright.llm.arrays import (
    flatten_lists,
    list_array,
    mixed,
    offsets_to_parent_indices,
    sum_segments,
    iter_text_chunks,
)
from lapwright.llm.corpus import (
    filter_by_doc_ids,
    select_id_and_text,
    get_shuffle_partitions,
    store,
)
from lapwright.llm.minhash import (
    compute_lsh_buckets,
    build_probe_orders,
    build_shingle_sets,
    compute_signatures,
)
from lapwright.operators.components import connected_components
from lapwright.operators.joins import lookup_join
from lapwright.operators.rows import first_per_key
from lapwright.session import work_scope


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.
    A pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** bands, which by default is
    5e-7 at 0.8 and 2e-16 at 0.9. `tile_shingles` bounds the size of each side of a tile and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_rows: int = 6
    tile_shingles: int = 500_000

    def links(self, total_size, sym_diff_size):
        """Return whether two sets meet the Jaccard threshold, given their summed size and symmetric difference size."""
        return sym_diff_size * (100 + self.percent) <= total_size * (100 - self.percent)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the lowest id in the component) and `kept` (whether the row has
    that id).

    Null texts and texts without words match nothing. Rows that share an id count as one document, which can match on
    any of their texts. A row with a null id matches nothing, has no component and is kept. Other columns are
    ignored. Shingles are compared by their 64-bit hashes.
    """
    texts = select_id_and_text(docs)
    with work_scope() as keep:
        sketches, _ = store(_shingle_documents(texts, similarity, with_sets=False))
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        representatives = valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("centre")
        )
        exact_match_edges = lookup_join(
            valid_sketches, representatives, ["digest"], "inner"
        ).select("doc_id", "centre")

        members, _ = store(
            _find_candidate_buckets(
                first_per_key(valid_sketches, ["digest"], [col("doc_id")])
            )
        )
        candidate_ids, metrics = store(members.select("doc_id").distinct())
        shingle_sets = _shingle_documents(
            filter_by_doc_ids(texts, candidate_ids, metrics["rows"]),
            similarity,
            with_sets=True,
        ).filter("n_shingles > 0")
        shingle_sets, _ = store(
            first_per_key(shingle_sets, ["doc_id", "digest"], [col("n_shingles")]).drop(
                "digest"
            )
        )

        components = connected_components(
            exact_match_edges.union(
                _verify_star_edges(members, shingle_sets, similarity)
            )
        )
        unresolved, metrics = store(
            _filter_by_shingle_overlap(
                _find_unresolved_members(members, components), shingle_sets, similarity
            )
        )
        labelled = _labelled(
            sketches.select("doc_id", "n_shingles"), components, "doc_id"
        )
        if metrics["rows"]:
            merged_components = connected_components(
                _find_cross_component_edges(unresolved, shingle_sets, similarity)
            )
            labelled = _labelled(labelled, merged_components, "component")

        is_representative = col("doc_id").eqNullSafe(col("component"))
        groups = labelled.select(
            "doc_id",
            "n_shingles",
            col("component").alias("component_id"),
            is_representative.alias("kept"),
        )
        return keep(store(groups)[0])


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one full row per group from `find_near_duplicate_groups`: the first by `doc_id`, then by `text`."""
    with work_scope() as keep:
        doc_counts = (
            find_near_duplicate_groups(docs, similarity)
            .dropna(subset="doc_id")
            .groupBy("doc_id", "kept")
            .count()
        )
        affected_ids, metrics = store(
            doc_counts.filter("NOT kept OR count > 1"), repeated=count_if("kept")
        )
        keep(affected_ids)
    unaffected_docs = filter_by_doc_ids(docs, affected_ids, metrics["rows"], "anti")
    if not metrics["repeated"]:
        return unaffected_docs
    duplicate_id_docs = filter_by_doc_ids(
        docs, affected_ids.filter("kept"), metrics["repeated"]
    )
    with_row_struct = duplicate_id_docs.select(
        "doc_id", "text", struct("*").alias("whole")
    )
    return unaffected_docs.union(
        first_per_key(with_row_struct, ["doc_id"], [asc_nulls_last("text")]).select(
            "whole.*"
        )
    )


def _shingle_documents(
    texts: DataFrame, similarity: Similarity, with_sets: bool
) -> DataFrame:
    """Compute each text's `n_shingles` and 128-bit set `digest`, plus `shingles` if `with_sets`, else LSH `buckets`."""
    output_col = "shingles" if with_sets else "buckets"

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_orders = build_probe_orders(similarity.bands * similarity.band_rows)
        for rows, chunk in iter_text_chunks(batches):
            values, offsets = build_shingle_sets(chunk, similarity.shingle_words)
            digests = np.column_stack(
                [sum_segments(values, offsets), sum_segments(mixed(values), offsets)]
            )
            columns = {
                "doc_id": rows["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": list(map(bytes, digests)),
            }
            if not with_sets:
                values = compute_lsh_buckets(
                    compute_signatures(values, offsets, probe_orders), similarity.bands
                ).ravel()
                offsets = np.arange(len(offsets)) * similarity.bands
            yield pa.record_batch(
                columns | {output_col: list_array(offsets, values.view(np.int64))}
            )

    return texts.mapInArrow(
        sketch_batches,
        f"doc_id long, n_shingles long, digest binary, {output_col} array<long>",
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of every bucket with more than one member, with its lowest id as `centre`."""
    entries = sketches.select("doc_id", explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), count("*").alias("members")
    )
    return lookup_join(
        entries, bucket_stats.filter("members > 1").drop("members"), ["bucket"], "inner"
    )


def _verify_star_edges(
    members: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    edges = members.filter("doc_id != centre").select("doc_id", "centre").distinct()
    centre_sets = shingle_sets.select(
        col("doc_id").alias("centre"), col("shingles").alias("central")
    )
    pairs = lookup_join(
        lookup_join(edges, centre_sets, ["centre"], "inner"),
        shingle_sets,
        ["doc_id"],
        "inner",
    )
    total_size = col("n_shingles") + size("central")
    sym_diff_size = total_size - 2 * size(array_intersect("shingles", "central"))
    return pairs.filter(similarity.links(total_size, sym_diff_size)).select(
        "doc_id", "centre"
    )


def _labelled(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Set `component` by looking up `node_col` in `components`. An isolated node is its own component."""
    labels = components.select(
        col("node").alias(node_col), col("component").alias("label")
    )
    return (
        lookup_join(df, labels, [node_col])
        .withColumn("component", coalesce("label", node_col))
        .drop("label")
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the non-centre members of buckets that may have missed edges, keyed by `hub`, their lowest component."""
    labelled = _labelled(members, components, "doc_id")
    is_leaf = col("doc_id") != col("centre")
    leaf_component = when(is_leaf, col("component"))
    hubs = labelled.groupBy("bucket").agg(
        F.min("component").alias("hub"),
        (F.min(leaf_component) < F.max(leaf_component)).alias("mixed"),
    )
    unresolved = lookup_join(
        labelled.filter(is_leaf), hubs.filter("mixed"), ["bucket"], "inner"
    )
    return unresolved.select("hub", "doc_id", "component").distinct()


def _filter_by_shingle_overlap(
    unresolved: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep documents that share enough shingles with the other components of their hub for a match to be possible.

    This prunes documents that only share a common passage in linear time, regardless of bucket size.
    """
    member_keys = ["hub", "doc_id", "component"]
    shingle_keys = ["hub", "shingle"]
    docs = lookup_join(store(unresolved)[0], shingle_sets, ["doc_id"], "inner")
    entries = docs.select(
        *member_keys, "n_shingles", explode("shingles").alias("shingle")
    )
    shared_shingles = (
        entries.groupBy(*shingle_keys)
        .agg((F.min("component") < F.max("component")).alias("shared"))
        .filter("shared")
    )
    overlap_counts = (
        lookup_join(entries, shared_shingles, shingle_keys, "inner")
        .groupBy(*member_keys, "n_shingles")
        .count()
    )
    return overlap_counts.filter(
        100 * col("count") >= similarity.percent * col("n_shingles")
    ).select(*member_keys)


def _find_cross_component_edges(
    unresolved: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find edges between the components of each hub.

    A hub's documents are hash-partitioned into blocks: first the minor components, then the main (largest) one. Each
    minor block is paired with every block to form tiles, so the main component is never compared with itself.
    """
    docs = lookup_join(unresolved, shingle_sets, ["doc_id"], "inner")
    weights = docs.groupBy("hub", "component").agg(F.sum("n_shingles").alias("weight"))
    minor_weight = F.sum("weight") - F.max("weight")
    max_block_weight = similarity.tile_shingles
    # When the minor components are small they are cheap to replicate, so split the main one across more tasks.
    main_block_weight = least(
        greatest(minor_weight, lit(max_block_weight / 64)), lit(max_block_weight)
    )
    layouts = weights.groupBy("hub").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil(minor_weight / max_block_weight).alias("stray_blocks"),
        ceil(F.max("weight") / main_block_weight).alias("main_blocks"),
    )
    minor_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    block = col("block")
    is_minor = col("component") != col("largest")
    doc_hash = xxhash64("doc_id")
    tiled_docs = (
        lookup_join(
            docs, store(layouts.filter("stray_blocks > 0"))[0], ["hub"], "inner"
        )
        .withColumn(
            "block",
            when(is_minor, pmod(doc_hash, minor_blocks)).otherwise(
                minor_blocks + pmod(doc_hash, main_blocks)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0),
                    when(is_minor, minor_blocks + main_blocks).otherwise(minor_blocks)
                    - 1,
                )
            ),
        )
        .withColumns({"low": least(block, "other"), "high": greatest(block, "other")})
        .select("hub", "low", "high", "block", "doc_id", "component", "shingles")
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        edges = np.array(list(_find_tile_edges(tile, similarity)), np.int64).reshape(
            -1, 2
        )
        return pa.table({"component": edges[:, 0], "other": edges[:, 1]})

    tile_keys = ["hub", "low", "high"]
    tiles = tiled_docs.repartition(
        get_shuffle_partitions(shingle_sets.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return tiles.applyInArrow(search_tile, "component long, other long")


def _find_tile_edges(
    tile: pa.Table, similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield enough edges to merge all components connected by matches between the tile's two blocks.

    Each shingle set is hashed into a parity bitmap. The Hamming distance between two bitmaps is a lower bound on the
    size of the symmetric difference, which prunes most candidates without false negatives before comparing full sets.
    """
    tile = tile.sort_by([("block", "ascending"), ("doc_id", "ascending")])
    shingles, offsets = flatten_lists(tile["shingles"].combine_chunks())
    shingles = shingles.to_numpy()
    sizes = np.diff(offsets)
    labels = tile["component"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    shingle_sets = np.split(shingles, offsets[1:-1])
    bitmaps = np.zeros((len(sizes), int(sizes.mean()) // 16 + 1), np.uint64)
    bits = np.uint64(1) << (shingles & 63).astype(np.uint64)
    np.bitwise_xor.at(
        bitmaps.ravel(),
        offsets_to_parent_indices(offsets) * bitmaps.shape[1]
        + (shingles >> 6) % bitmaps.shape[1],
        bits,
    )

    first_leaf = np.searchsorted(blocks, tile["high"][0].as_py())
    for centre in np.flatnonzero(blocks == tile["low"][0].as_py()):
        start = max(first_leaf, centre + 1)
        leaves = start + np.flatnonzero(labels[start:] != labels[centre])
        hamming_distances = np.bitwise_count(bitmaps[leaves] ^ bitmaps[centre]).sum(
            axis=1, dtype=np.int64
        )
        lower_bounds = np.maximum(
            hamming_distances, np.abs(sizes[leaves] - sizes[centre])
        )
        is_candidate = similarity.links(sizes[leaves] + sizes[centre], lower_bounds)
        leaves = leaves[is_candidate][
            np.argsort(lower_bounds[is_candidate], kind="stable")
        ]
        while len(leaves):
            leaf, leaves = leaves[0], leaves[1:]
            sym_diff_size = len(
                np.setxor1d(
                    shingle_sets[centre], shingle_sets[leaf], assume_unique=True
                )
            )
            if similarity.links(sizes[centre] + sizes[leaf], sym_diff_size):
                yield labels[centre], labels[leaf]
                labels[labels == labels[leaf]] = labels[centre]
                leaves = leaves[labels[leaves] != labels[centre]]
