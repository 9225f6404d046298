"""Search a corpus against a table too large to broadcast, in two scans regardless of size.

The table is stored in blocks, each with a set of short *anchor* phrases. A text can match a block
only if it contains one of them. The first scan prefilters the texts' phrases with a bounded Bloom
filter and joins them to the anchors. The second routes each text only to the blocks it matched.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from linernotes.llm.tasks import (
    map_batches,
    map_cogroups,
    map_groups,
    ship_library,
    store,
    batch_texts_by_bytes,
)
from linernotes.llm.words import Words, ngram_hashes, tokenise_alphanumeric
from linernotes.operators.joins import balanced_join, bloom_filter_by_keys
from linernotes.operators.rows import spread
from linernotes.sources.scratch import drop_materialized

ANCHOR_WORDS = 16
# 32 MB. A saturated Bloom filter only passes more false positives to the exact join.
FILTER_CELLS = 1 << 22


def build_anchor_table(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    """Return ``(length, anchor)`` for phrases in ``words``. Long phrases use only their prefix."""
    lengths = np.minimum(lengths, ANCHOR_WORDS)
    anchors = np.zeros(len(starts), np.uint64)
    for length, hashes in enumerate(
        ngram_hashes(words.hashes(), lengths.max(initial=0)), 1
    ):
        anchors[lengths == length] = hashes[starts[lengths == length]]
    return pa.table({"length": lengths, "anchor": anchors.view(np.int64)})


def search_blocks(
    texts: DataFrame,
    table: DataFrame,
    get_anchors: Callable[[pa.Table], pa.Table],
    search: Callable[[pa.Table, pa.Array], pa.Array],
    result_type: str,
    bytes_per_replica: int,
) -> DataFrame:
    """Materialize ``(digest, found)`` for each distinct text and block that share an anchor.

    ``texts`` has ``(digest, text)``, and the materialized ``table`` has a ``block`` column.
    ``get_anchors`` returns a block's anchors in the ``build_anchor_table`` format, and ``search``
    returns one result per text routed to the block. Hot blocks are replicated, with ``lane`` as
    the salt, so that each replica receives about ``bytes_per_replica`` of text.
    """

    def index_block(block: pa.Table) -> pa.Table:
        unique = _distinct(get_anchors(block))
        masks = _bloom_filter_masks(unique["anchor"].to_numpy())
        return pa.table(
            [*unique, masks, pa.repeat(block["block"][0], len(unique))], anchor_columns
        )

    def search_replica(group: pa.Table, block: pa.Table) -> pa.Table:
        group_texts = group["text"].combine_chunks()
        chunks = [search(block, group_texts)] if len(group_texts) else []
        return pa.table(
            {"digest": group["digest"], "found": pa.chunked_array(chunks, arrow_type)}
        )

    ship_library(texts.sparkSession)
    anchor_columns = ["length", "anchor", "mask", "block"]
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))
    schema = ", ".join(f"{name} long" for name in anchor_columns)
    anchors = store(
        map_groups(spread(table, "block").groupBy("block"), index_block, schema)
    )
    phrases = store(_find_candidate_phrases(texts, anchors))
    matched = balanced_join(phrases, anchors.select("anchor", "block"), ["anchor"])
    routes = store(matched.select("digest", "size", "block").distinct())
    replica_counts = store(
        routes.groupBy("block").agg(
            ceil(F.sum("size") / bytes_per_replica).alias("lanes")
        )
    )

    routed_texts = (
        bloom_filter_by_keys(texts, routes, ["digest"])
        .dropDuplicates(["digest"])
        .join(balanced_join(routes, replica_counts, ["block"]), "digest")
        .select(
            "block", pmod(xxhash64("digest"), "lanes").alias("lane"), "digest", "text"
        )
    )
    salts = explode(sequence(lit(0), col("lanes") - 1))
    replicas = balanced_join(table, replica_counts, ["block"]).withColumn("lane", salts)
    sides = (
        spread(df, "block", "lane").groupBy("block", "lane")
        for df in (routed_texts, replicas)
    )
    results = store(
        map_cogroups(*sides, search_replica, f"digest binary, found {result_type}")
    )
    drop_materialized(anchors, phrases, routes, replica_counts)
    return results


def _find_candidate_phrases(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return ``(digest, size, anchor)`` for all anchors in the texts, plus some false positives."""
    num_anchors, lengths = anchors.agg(count("*"), collect_set("length")).first()
    bitset = np.zeros(min(num_anchors + 1, FILTER_CELLS), np.int64)
    cell = pmod(shiftright("anchor", 24), len(bitset)).alias("cell")
    cell_bits = anchors.groupBy(cell).agg(bit_or("mask").alias("bits")).toArrow()
    bitset[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bitset)

    def probe_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = tokenise_alphanumeric(chunk["text"])
        bloom = bloom_broadcast.value
        for length, hashes in enumerate(
            ngram_hashes(words.hashes(), max(lengths, default=0)), 1
        ):
            if length in lengths:
                keys = hashes.view(np.int64)
                positions = np.flatnonzero(
                    _bloom_filter_masks(keys) & ~bloom[(keys >> 24) % len(bloom)] == 0
                )
                row_indices = np.searchsorted(words.offsets, positions, "right") - 1
                candidates = _distinct(
                    pa.table({"row": row_indices, "anchor": keys[positions]})
                )
                source_rows = pa.table(chunk.select(["digest", "size"])).take(
                    candidates["row"]
                )
                yield from source_rows.append_column(
                    "anchor", candidates["anchor"]
                ).to_batches()

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_texts_by_bytes(batch["text"]):
                yield from probe_chunk(batch[row_slice])

    sized_texts = texts.withColumn(
        "size", octet_length("text") + octet_length("digest")
    )
    return map_batches(
        sized_texts, probe_batches, "digest binary, size int, anchor long"
    )


def _bloom_filter_masks(keys: np.ndarray) -> np.ndarray:
    """Return the mask of up to four bits that each key sets in its Bloom filter cell."""
    return np.bitwise_or.reduce(
        [1 << ((keys >> shift) & 63) for shift in (0, 6, 12, 18)]
    )


def _distinct(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])
