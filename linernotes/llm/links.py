"""Link similar rows by multi-index hashing of short codes, without materializing the pairs.

1. Exact duplicates collapse into one *node*, which gets a code. Each substring of the code is a key
   into a separate hash table, and nodes with the same key share a *bucket*.
2. Tasks screen each bucket's pairs using only code prefixes, so entries stay small regardless of
   the number of tables. Large buckets are split into tiles.
3. Nodes are partitioned into bounded *blocks* that co-locate similar nodes. Screening emits only
   the blocks in which a node has candidates, and its payload is shuffled once to each of them. A
   Bloom filter drops payloads without candidates before the shuffle.
4. Tasks verify the pairs between two blocks exactly. They emit each node's link count and a
   spanning forest, whose connected components are the classes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from linernotes.llm.tasks import map_batches, store
from linernotes.llm.vectors import expand_ranges, hash_rows, runs
from linernotes.llm.words import Utf8Buffer
from linernotes.operators.graphs import connected_components
from linernotes.operators.joins import (
    balanced_join,
    disable_broadcast,
    bloom_filter_by_keys,
)
from linernotes.session import shuffle_partitions
from linernotes.sources.scratch import drop_materialized

SKETCH_SCHEMA = "identity binary, weight long, code binary"

_WORK_PER_STEP = 1 << 20
# The low bits of a part id are its index within its node group; the high bits identify the group.
_PART_BITS = 26


class Similarity(Protocol):
    """Interface for comparing payloads, both approximately (by code) and exactly.

    A code's prefix holds the keys of its first ``head_tables`` tables. ``cheap_screen`` means that
    screening a pair is cheaper than checking whether it already collided in an earlier table.
    """

    tables: int
    head_tables: int
    key_bytes: int
    cheap_screen: bool

    def sketch(self, payload: Column) -> Column:
        """Return a ``SKETCH_SCHEMA`` struct for the payload.

        Payloads with the same ``identity`` are duplicates, and a null identity is never linked.
        ``weight`` is the number of values to compare, and ``code`` holds one key per table.
        """

    def screen(
        self, codes: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the candidate pairs to verify, given one code prefix per row."""

    def verify(
        self, payloads: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair is linked. The input pairs are sorted by ``left``."""


@dataclass(frozen=True)
class Tiling:
    """Approximate per-task size limits for each side of a screening or verification tile."""

    screened_nodes: int = 1024
    block_nodes: int = 256
    block_weight: int = 1 << 19

    def blocks(self, num_nodes: Column, weight: Column, num_tasks: int) -> Column:
        """Return a node group's block count. Blocks shrink by up to 4x to improve parallelism."""
        required = greatest(num_nodes / self.block_nodes, weight / self.block_weight)
        return ceil(
            greatest(required, least(4 * required, lit(math.sqrt(8 * num_tasks))))
        )


def link_rows(
    df: DataFrame, similarity: Similarity, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return ``(id, digest, n_links, class_id, kept)`` for each ``(id, digest, payload)`` row.

    ``digest`` identifies the payload. ``n_links`` counts the other rows that are directly linked,
    and ``class_id`` is the smallest id in the connected component. ``kept`` flags the rows with
    that id, breaking ties between payloads by smallest digest. Null ids sort last.
    """
    sketch = similarity.sketch(col("payload")).alias("sketch")
    sketches = store(
        df.select("id", "digest", sketch).select("id", "digest", "sketch.*")
    )
    row_key = struct(col("id").isNull().alias("unnamed"), "id", "digest")
    nodes = store(
        sketches.filter(col("identity").isNotNull())
        .groupBy("identity", "weight", "code")
        .agg(count("*").alias("copies"), F.min(row_key).alias("leader"))
        .withColumn("node", monotonically_increasing_id())
    )
    candidates = _screen_buckets(nodes, similarity, tiling)
    candidate_nodes = store(
        candidates.join(nodes, "node")
        .withColumns({"digest": col("leader.digest"), "code": _code_prefix(similarity)})
        .drop("identity", "leader")
    )
    verified = store(_verify_blocks(_with_payloads(candidate_nodes, df), similarity))
    components = store(_assign_components(nodes, verified))
    drop_materialized(nodes, candidates, candidate_nodes, verified)

    canonical_key = coalesce("leader", row_key)
    members = sketches.select(
        "id", "digest", coalesce("identity", lit(b"")).alias("identity")
    )
    return balanced_join(members, components, ["identity"], "left").select(
        "id",
        "digest",
        coalesce("n_links", lit(0)).alias("n_links"),
        canonical_key["id"].alias("class_id"),
        (canonical_key == row_key).alias("kept"),
    )


def assign_tile_partition(
    key_cols: list[str], low: Column, high: Column, num_tasks: int
) -> Column:
    """Return the partition id for the tile formed by two parts.

    Tiles within one node group are assigned round-robin, because hashing would distribute them
    unevenly. Tiles that span two groups are hash-partitioned.
    """
    low_group, high_group = (shiftright(part, _PART_BITS) for part in (low, high))
    column, row = (pmod(part, 1 << _PART_BITS) for part in (low, high))
    round_robin = F.hash(*key_cols, low_group) + shiftright(row * (row + 1), 1) + column
    slot = when(low_group == high_group, round_robin).otherwise(
        xxhash64(*key_cols, low, high)
    )
    return pmod(slot, num_tasks).cast("int")


def _code_prefix(similarity: Similarity) -> Column:
    return substring("code", 1, similarity.head_tables * similarity.key_bytes)


def _screen_buckets(
    nodes: DataFrame, similarity: Similarity, tiling: Tiling
) -> DataFrame:
    """Return ``(node, block, others)``, listing the blocks with each node's screened candidates."""
    width = similarity.key_bytes
    keys = nodes.select(
        "node",
        "code",
        explode(sequence(lit(0), lit(similarity.tables - 1))).alias("table"),
    )
    bucket = xxhash64("table", substring("code", col("table") * width + 1, width))
    keys = keys.select("node", "table", bucket.alias("bucket"))
    shared_buckets = store(keys.groupBy("bucket").count().filter(col("count") > 1))
    # Similar nodes tend to have the same largest bucket, so use it as the blocking key.
    members = store(
        balanced_join(disable_broadcast(keys), shared_buckets, ["bucket"])
        .groupBy("node")
        .agg(collect_list(struct("count", "bucket", "table")).alias("buckets"))
        .join(
            nodes.select("node", "weight", _code_prefix(similarity).alias("code")),
            "node",
        )
        .withColumn("anchor", array_max("buckets")["bucket"])
    )
    num_blocks = tiling.blocks(
        count("*"), F.sum("weight"), shuffle_partitions(nodes.sparkSession)
    )
    hot_keys = store(
        members.groupBy("anchor").agg(num_blocks.alias("blocks")).filter("blocks > 1")
    )

    salt = pmod(xxhash64("node"), coalesce("blocks", lit(1)))
    block = shiftleft("anchor", _PART_BITS).bitwiseXOR(salt)
    num_parts = ceil(col("count") / tiling.screened_nodes)
    entries = (
        balanced_join(members, hot_keys, ["anchor"], "left")
        .select("node", "code", block.alias("block"), inline("buckets"))
        .withColumn("own", pmod(xxhash64("node", "bucket"), num_parts))
        .withColumn("other", explode(sequence(lit(0), num_parts - 1)))
        .withColumn("weight", lit(similarity.tables))
    )

    def screen_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, codes, left, right in _pairs_within_tiles(batches):
            table_ids = tiles["table"].to_numpy()
            if similarity.cheap_screen:
                prefiltered = similarity.screen(codes, left, right)
                left = left[prefiltered]
                right = right[prefiltered]
            left, right = _deduplicate_candidate_pairs(
                codes, similarity.head_tables, table_ids, left, right
            )
            passed = similarity.screen(codes, left, right)
            endpoints = np.concatenate([left[passed], right[passed]])
            targets = tiles["block"].take(np.roll(endpoints, len(passed)))
            hits = pa.table({"row": endpoints, "other": targets}).group_by(
                "row", use_threads=False
            )
            hits = hits.aggregate([("other", "distinct")])
            result = tiles.select(["node", "block"]).take(hits["row"])
            yield from result.append_column(
                "others", hits["other_distinct"]
            ).to_batches()

    tiles = _partition_into_tiles(entries, ["bucket"], ["block", "table"])
    candidates = store(
        map_batches(tiles, screen_pairs, "node long, block long, others array<long>")
        .groupBy("node", "block")
        .agg(array_distinct(flatten(collect_list("others"))).alias("others"))
    )
    drop_materialized(shared_buckets, members, hot_keys)
    return candidates


def _with_payloads(nodes: DataFrame, df: DataFrame) -> DataFrame:
    """Join each node to its payload on ``digest``."""
    prefiltered = bloom_filter_by_keys(
        df.select("digest", "payload"), nodes, ["digest"]
    )
    return prefiltered.dropDuplicates(["digest"]).join(nodes, "digest")


def _verify_blocks(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(node, neighbour, links)``: each node's component root and link count per tile."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, codes, left, right in _pairs_within_tiles(batches):
            passed = similarity.screen(codes, left, right)
            payloads = tiles["payload"].combine_chunks()
            linked = passed[similarity.verify(payloads, left[passed], right[passed])]
            left, right = left[linked], right[linked]
            node_ids = tiles["node"].to_numpy()
            row_counts = tiles["copies"].to_numpy()
            link_counts = np.zeros(len(node_ids), np.int64)
            np.add.at(
                link_counts, np.append(left, right), row_counts[np.append(right, left)]
            )
            roots = _min_node_in_component(node_ids, left, right)
            result = pa.record_batch(
                {"node": node_ids, "neighbour": roots, "links": link_counts}
            )
            yield result.filter(pa.array(link_counts > 0))

    entries = candidates.withColumn("own", col("block")).withColumn(
        "other", explode("others")
    )
    tiles = _partition_into_tiles(entries, [], ["copies", "payload"])
    return map_batches(tiles, verify_pairs, "node long, neighbour long, links long")


def _assign_components(nodes: DataFrame, verified: DataFrame) -> DataFrame:
    """Return ``(identity, n_links, leader)`` for nodes that have duplicates or links."""
    labels = connected_components(verified.select("node", "neighbour"))
    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    labelled = store(
        nodes.join(labels.join(link_counts, "node"), "node", "left")
        .withColumns({"n_links": n_links, "label": coalesce("label", "node")})
        .select("identity", "leader", "n_links", "label")
        .filter(col("n_links") > 0)
    )
    canonical_keys = labelled.groupBy("label").agg(F.min("leader").alias("leader"))
    return balanced_join(labelled.drop("leader"), canonical_keys, ["label"]).drop(
        "label"
    )


def _partition_into_tiles(
    df: DataFrame, key_cols: list[str], extra_cols: list[str]
) -> DataFrame:
    """Co-locate the rows of each pair of parts (``own``, ``other``), sorted by tile and side."""
    num_tasks = shuffle_partitions(df.sparkSession)
    low = least("own", "other")
    high = greatest("own", "other")
    side = (col("own") > col("other")).cast("int") - (col("own") < col("other")).cast(
        "int"
    )
    tiles = df.withColumns(
        {
            "task": assign_tile_partition(key_cols, low, high, num_tasks),
            "tile": xxhash64(*key_cols, low, high),
            "side": side,
        }
    )
    partitioned = tiles.repartitionById(num_tasks, col("task"))
    projected = partitioned.select(
        "tile", "side", "node", "weight", "code", *extra_cols
    )
    return projected.sortWithinPartitions("tile", "side", "node")


def _pairs_within_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the rows, codes and paired row indices for a few complete tiles at a time.

    Rows on side -1 pair with rows on side 1, and rows on side 0 pair with each other.
    """
    for rows in _rebatch_by_tile(batches):
        tile = rows["tile"].to_numpy()
        side = rows["side"].to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1], [True]]))
        starts, sizes = bounds[:-1], np.diff(bounds)
        ends = np.repeat(bounds[1:], sizes)
        right_starts = np.repeat(starts + np.add.reduceat(side < 0, starts), sizes)
        pair_starts = np.select(
            [side < 0, side > 0], [right_starts, ends], np.arange(len(tile)) + 1
        )
        tile_costs = np.add.reduceat(
            ends - pair_starts + rows["weight"].to_numpy(), starts
        )
        for tile_slice in runs(tile_costs, _WORK_PER_STEP):
            span = slice(bounds[tile_slice.start], bounds[tile_slice.stop])
            counts = ends[span] - pair_starts[span]
            codes = Utf8Buffer(rows["code"][span].combine_chunks()).data.reshape(
                len(counts), -1
            )
            left = np.repeat(np.arange(len(counts)), counts)
            yield rows[span], codes, left, expand_ranges(
                pair_starts[span] - span.start, counts
            )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile so that no tile is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        tile = batch["tile"].to_numpy()
        if last_start := int(np.searchsorted(tile, tile[-1])):
            yield pa.Table.from_batches([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _deduplicate_candidate_pairs(
    codes: np.ndarray,
    num_tables: int,
    table_ids: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs whose prefixes collide in an earlier table. Missed duplicates only waste work."""
    keys = hash_rows(codes.reshape(len(codes), num_tables, -1).T)
    for earlier_table, key in enumerate(keys[: table_ids.max()]):
        key = np.where(
            earlier_table < table_ids, key, np.arange(len(key), dtype=np.uint64)
        )
        keys_differ = key[left] != key[right]
        left = left[keys_differ]
        right = right[keys_differ]
    return left, right


def _min_node_in_component(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each row's connected component, given edges between rows."""
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    return min_nodes[roots]
