"""Near-duplicate document detection with b-bit MinHash (Li and König, 2010).

Each text is represented as a set of word shingles, with ASCII letters lowercased. Texts are linked
if their Jaccard similarity meets a threshold, and the connected components form duplicate groups.

Exact copies are deduplicated first. Texts that match on an LSH band share a bucket, and buckets with
the same most central text form a candidate group (the ``crowd`` column). Within a candidate group,
a similarity estimate from the packed low bits filters out dissimilar pairs, and the remaining pairs
are verified against the full shingle sets.

Bucket sizes are not capped and pairs are never materialized: each task processes a tile of texts and
emits only links that merge two components. A large candidate group is first split into tiles that
each include its central text, which connects that text's near duplicates in linear time. Only
members outside the group's largest component are then compared with all other members.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from shoptrail.llm.arrays import (
    to_list_array,
    run_start_mask,
    chained,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    sliding_reduce,
)
from shoptrail.llm.frames import (
    ID_ONLY,
    Columns,
    annotate,
    carried,
    join_to_representative,
    text,
    text_hash_key,
    unpack_passthrough,
)
from shoptrail.llm.texts import Texts
from shoptrail.operators.components import find_component_roots
from shoptrail.operators.joins import lookup_join
from shoptrail.storage.scratch import materialize, release

# A candidate is dropped only if its estimated similarity is this many standard errors below the threshold.
_SAFETY_MARGIN = 4.5

# Target number of texts per tile in the first and second comparison passes; fewer if the texts are long.
_FIRST_TILE, _SECOND_TILE = 64, 512
_TILE_SHINGLES = 500_000


class MinHash(NamedTuple):
    """Similarity threshold and MinHash LSH parameters. ``bits`` must divide 64.

    With the defaults, the LSH false negative rate is 1 in 50,000 for pairs exactly at the threshold
    and 1 in 8 million for pairs at 80 percent similarity.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    rows_per_band: int = 5
    bits: int = 4

    @property
    def slots(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.rows_per_band

    def sketch(self, texts: Texts) -> Columns:
        """Compute each text's ``n_shingles``, ``buckets`` and packed ``signature`` (empty if it has no words)."""
        hashes, sizes = self.shingle_sets(texts, exact=False)
        shingles = hashes.astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        num_nonempty = np.count_nonzero(sizes)
        seeds = mix64(np.arange(1, self.slots + 1, dtype=np.uint64))
        min_hashes = np.empty((self.slots, num_nonempty), np.uint64)
        for slot, multiplier in enumerate(seeds.astype(np.uint32) | np.uint32(1)):
            min_hashes[slot] = np.minimum.reduceat(shingles * multiplier, starts)
        min_hashes = mix64(min_hashes.T + seeds)

        buckets = min_hashes.reshape(num_nonempty, self.bands, self.rows_per_band).sum(
            2
        )
        slots_per_long = 64 // self.bits
        num_longs = math.ceil(self.slots / slots_per_long)
        low_bits = np.pad(
            min_hashes & np.uint64(2**self.bits - 1),
            ((0, 0), (0, num_longs * slots_per_long - self.slots)),
        )
        packed = (
            low_bits.reshape(num_nonempty, num_longs, slots_per_long)
            << np.arange(0, 64, self.bits, dtype=np.uint64)
        ).sum(2)
        return {
            "n_shingles": sizes,
            "buckets": to_list_array(
                buckets.ravel().view(np.int64),
                lengths_to_offsets((sizes > 0) * self.bands),
            ),
            "signature": to_list_array(
                packed.ravel().view(np.int64),
                lengths_to_offsets((sizes > 0) * num_longs),
            ),
        }

    def estimate(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarities from packed signatures, correcting for random collisions."""
        diff_bits = (signature ^ other_signatures).view(np.uint64)
        for level in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> np.uint64(1 << level)
        low_bit_mask = np.uint64(sum(1 << bit for bit in range(0, 64, self.bits)))
        mismatches = np.bitwise_count(diff_bits & low_bit_mask).sum(-1)
        return 1 - mismatches / self.slots / (1 - 0.5**self.bits)

    def lowest_estimate(self) -> float:
        """Return the minimum estimated similarity for a pair to go on to exact verification."""
        threshold = self.min_percent / 100
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = (1 - threshold) * no_collision_prob
        return (
            threshold
            - _SAFETY_MARGIN
            * math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.slots)
            / no_collision_prob
        )

    def shingle_sets(self, texts: Texts, exact: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles and their count. Short texts are padded to one shingle.

        Shingles are hashes or, if ``exact``, collision-free IDs valid only within this batch of texts.
        """
        words = texts.lower().words()
        padding = self.shingle_words - 1
        symbols, combine = (
            (words.ids + 1, _factorize_pairs) if exact else (words.hashes(), chained)
        )
        padded = np.insert(symbols, np.repeat(words.offsets[1:], padding), 0)
        counts = np.maximum(words.per_text() - padding, words.per_text() > 0)
        starts = concat_ranges(
            lengths_to_offsets(words.per_text() + padding)[:-1], counts
        )
        shingles = sliding_reduce(padded, self.shingle_words, combine)[starts]
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        text_indices = offsets_to_row_indices(offsets)
        distinct_mask = run_start_mask(shingles) | run_start_mask(text_indices)
        return shingles[distinct_mask], np.bincount(
            text_indices[distinct_mask], minlength=len(texts)
        )


def near_duplicate_groups(
    docs: DataFrame, method: MinHash = MinHash(), keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest ``doc_id`` in the connected component, with nulls last. A text
    shorter than a shingle counts as one shingle. Null, empty and blank texts have no shingles and
    match nothing, not even each other. Duplicate rows get identical results.
    """
    keyed_df = docs.select(carried(keep), "doc_id", text_hash_key())
    groups_df = _group_distinct_texts(docs, method).select(
        "key", "n_shingles", "component_id"
    )
    component_expr = "if(n_shingles > 0, component_id, doc_id)"
    return unpack_passthrough(
        keyed_df.join(groups_df, "key"),
        n_shingles="n_shingles",
        component_id=component_expr,
        kept=f"doc_id <=> {component_expr}",
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each duplicate group, with all columns unchanged.

    Exactly one row is kept even if IDs are tied, duplicated or null. Texts without words are all
    kept, but only once per ID.
    """
    is_blank = ~text().rlike(r"[^\x20\x09-\x0D]")
    keyed_df = docs.select(
        carried(docs.columns),
        text_hash_key(),
        xxhash64("doc_id").alias("id"),
        is_blank.alias("blank"),
    )
    representatives_df = (
        _group_distinct_texts(docs, method)
        .where("leads")
        .selectExpr("key", "xxhash64(component_id) AS id", "leads")
    )
    # Including the ID in the join key avoids skew by spreading copies of one text across tasks.
    return unpack_passthrough(
        keyed_df.join(representatives_df, ["key", "id"], "left")
        .where("leads OR blank")
        .dropDuplicates(["key", "id"])
    )


def _group_distinct_texts(docs: DataFrame, method: MinHash) -> DataFrame:
    """Return each distinct text's ``key``, ``n_shingles``, ``component_id`` and representative flag (``leads``)."""
    keyed_df = docs.select(text_hash_key(), "doc_id", text())
    sketches_df = annotate(
        keyed_df,
        method.sketch,
        "n_shingles bigint, buckets array<bigint>, signature array<bigint>",
    )
    distinct_df = sketches_df.groupBy("key", "n_shingles", "buckets", "signature").agg(
        F.min("doc_id").alias("doc_id")
    )
    nodes_df = materialize(
        distinct_df.withColumn("node", monotonically_increasing_id()), "sketches"
    )

    roots_df = _link_near_duplicates(keyed_df, nodes_df, method)
    labelled_df = _with_leaders(
        nodes_df.select("node", "key", "doc_id", "n_shingles"), roots_df
    )
    representative = F.min(struct(isnull("doc_id"), "doc_id", "key")).alias("first")
    representatives_df = (
        nodes_df.join(roots_df, "node").groupBy("leader").agg(representative)
    )
    groups_df = lookup_join(labelled_df, representatives_df, ["leader"]).selectExpr(
        "key",
        "n_shingles",
        "ifnull(first.doc_id, doc_id) AS component_id",
        "ifnull(first.key = key, true) AS leads",
    )
    groups_df = materialize(groups_df, "groups")
    release(nodes_df, roots_df)
    return groups_df


def _link_near_duplicates(
    rows: DataFrame, nodes_df: DataFrame, method: MinHash
) -> DataFrame:
    """Return the component root (``leader``) of each ``node`` that has a verified link."""
    candidate_nodes_df = materialize(
        nodes_df.drop("buckets").join(_assign_candidate_groups(nodes_df), "node"),
        "crowds",
    )
    candidates_df = materialize(
        join_to_representative(rows, candidate_nodes_df).dropDuplicates(["node"]),
        "candidates",
    )
    members_df = candidates_df.select(
        "node", "n_shingles", "signature", "text", explode("crowds").alias("crowd")
    )
    tile_counts_df = members_df.groupBy("crowd").agg(
        _tile_count(_FIRST_TILE).alias("tiles")
    )
    large_groups_df = materialize(tile_counts_df.where("tiles > 1"), "large-crowds")

    initial_roots_df = find_component_roots(
        _find_cross_component_links(
            _tile_around_centres(members_df, large_groups_df), method
        )
    )
    pending_df = _with_leaders(
        members_df.join(large_groups_df, "crowd", "left_semi"), initial_roots_df
    )
    roots_df = find_component_roots(
        _find_cross_component_links(_tile_unmatched_members(pending_df), method).union(
            initial_roots_df
        )
    )
    release(candidate_nodes_df, candidates_df, large_groups_df, initial_roots_df)
    return roots_df


def _assign_candidate_groups(nodes_df: DataFrame) -> DataFrame:
    """Assign each ``node`` to candidate groups (``crowds``), keyed by its shared buckets' most central nodes.

    Centrality is the total size of a node's shared buckets, which favours an original over its edited copies.
    """
    members_df = nodes_df.select("node", explode("buckets").alias("bucket"))
    shared_buckets_df = (
        lookup_join(
            members_df,
            members_df.groupBy("bucket").count().where("count > 1"),
            ["bucket"],
            "inner",
        )
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
        .select("node", "centrality", explode("buckets").alias("bucket"))
    )
    centres_df = shared_buckets_df.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("crowd")
    )
    return (
        lookup_join(shared_buckets_df, centres_df, ["bucket"], "inner")
        .groupBy("node")
        .agg(collect_set("crowd").alias("crowds"))
    )


def _tile_around_centres(
    members_df: DataFrame, large_groups_df: DataFrame
) -> DataFrame:
    """Assign each member to one tile of its candidate group, replicating the central node to every tile."""
    tiles_expr = "if(node = crowd, sequence(0L, tiles - 1), array(pmod(xxhash64(node, crowd), tiles)))"
    return (
        members_df.join(large_groups_df, "crowd", "left")
        .fillna({"tiles": 1})
        .selectExpr(
            "*", f"explode({tiles_expr}) AS tile", "node AS leader", "true AS probes"
        )
    )


def _tile_unmatched_members(members_df: DataFrame) -> DataFrame:
    """Build tiles pairing the members outside a candidate group's largest component with the whole group."""
    components_df = members_df.groupBy("crowd", "leader").agg(
        F.sum(_tile_load(_SECOND_TILE)).alias("size")
    )
    multi_component_df = (
        components_df.groupBy("crowd")
        .agg(
            expr("max_by(leader, struct(size, leader)) AS largest"),
            expr(f"ceil(sum(size) / {_TILE_SHINGLES}) AS parts"),
            expr(f"ceil((sum(size) - max(size)) / {_TILE_SHINGLES}) AS blocks"),
        )
        .where("blocks > 0")
    )
    member_tiles_expr = "transform(sequence(0L, blocks - 1), block -> block * parts + pmod(xxhash64(node), parts))"
    probe_tiles_expr = "transform(sequence(0L, parts - 1), part -> pmod(xxhash64(node), blocks) * parts + part)"
    return (
        lookup_join(members_df, multi_component_df, ["crowd"], "inner")
        .selectExpr(
            "*",
            "explode(if(leader = largest, array(false), array(false, true))) AS probes",
        )
        .selectExpr(
            "*", f"explode(if(probes, {probe_tiles_expr}, {member_tiles_expr})) AS tile"
        )
    )


def _tile_load(texts_per_tile: int) -> Column:
    """Return the number of shingles a text counts for against a tile's capacity."""
    return greatest("n_shingles", lit(_TILE_SHINGLES // texts_per_tile))


def _tile_count(texts_per_tile: int) -> Column:
    return ceil(F.sum(_tile_load(texts_per_tile)) / _TILE_SHINGLES)


def _find_cross_component_links(tiles: DataFrame, method: MinHash) -> DataFrame:
    """Compare each text flagged ``probes`` with its tile and return links (``a``, ``b``) between component roots."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("probes", "descending")])
        signatures = (
            pc.list_flatten(tile["signature"]).to_numpy().reshape(len(tile), -1)
        )
        shingles, sizes = method.shingle_sets(
            Texts.of(tile["text"].combine_chunks()), exact=True
        )
        offsets = lengths_to_offsets(sizes)
        roots = tile["leader"].to_numpy().copy()
        last_probe_by_shingle = np.full(shingles.max() + 1, -1)
        for probe in np.flatnonzero(tile["probes"]):
            candidates = probe + np.flatnonzero(roots[probe:] != roots[probe])
            candidates = candidates[
                method.estimate(signatures[probe], signatures[candidates])
                >= method.lowest_estimate()
            ]
            last_probe_by_shingle[shingles[offsets[probe] : offsets[probe + 1]]] = probe
            is_shared = (
                last_probe_by_shingle[
                    shingles[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == probe
            )
            intersection_sizes = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                100 * intersection_sizes
                >= method.min_percent
                * (sizes[probe] + sizes[candidates] - intersection_sizes)
            ]
            if len(matches):
                roots[np.isin(roots, roots[matches])] = roots[probe]
        return pa.table({"a": tile["leader"], "b": roots}).filter(
            roots != tile["leader"].to_numpy()
        )

    projected_df = tiles.select(
        "crowd", "tile", "probes", "leader", "signature", "text"
    )
    return projected_df.groupBy("crowd", "tile").applyInArrow(
        find_tile_links, "a bigint, b bigint"
    )


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return pd.factorize(first << 32 | second)[0]


def _with_leaders(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return nodes_df.join(roots_df, "node", "left").withColumn(
        "leader", coalesce("leader", "node")
    )
