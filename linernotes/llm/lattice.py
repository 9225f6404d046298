"""Lattice-based word segmentation using only native Spark expressions.

Each word's substrings are joined to the piece table, the resulting edges are grouped by word, and a
higher-order ``aggregate`` runs Viterbi over them. The maximum piece length bounds the lookback, so
full paths are kept only for prefixes in that window, and earlier prefixes keep just a backpointer
to the start of their last piece. The cost is therefore linear in the word length.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_intersect,
    array_prepend,
    array_repeat,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    nullif,
    octet_length,
    posexplode,
    reverse,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    substring,
    transform,
    try_element_at,
    when,
)

from linernotes.functions.expressions import let, struct_of
from linernotes.llm.arrays import CHUNK_SIZE, chunk_array
from linernotes.llm.piece_model import PLACE_BITS, PieceModel
from linernotes.llm.tasks import store
from linernotes.operators.rows import spread
from linernotes.sources.scratch import materialize_and_aggregate, drop_materialized

# Characters per word part, chosen so that a part's continuation bitmask fits in one long.
PART_CHARS = 64
# Maximum characters whose edges are collected into one row. Longer words take one job per section.
SECTION_CHARS = 256 * PART_CHARS
# Substrings at least this long are candidates only if some piece has the same suffix.
_ENDING_CHARS = 4


def word_key(word: Column) -> Column:
    """Return a join key: the word itself if short, else a digest too long to collide with one."""
    return when(octet_length(word) <= PART_CHARS, word).otherwise(sha2(word, 384))


def segment_words(
    words: DataFrame, model: PieceModel, section_chars: int = SECTION_CHARS
) -> DataFrame:
    """Segment distinct normalised words into ``(word, part, value)`` rows, keyed by ``word_key``.

    ``value`` is a continuation bitmask: bit ``i`` is set if character ``i`` of the part is in the
    same piece as the next character. Parts after a word's last set bit may be omitted.
    """
    lattice = _Lattice(words.sparkSession, model)
    length = F.length("word")
    edges_df = lattice.edges(
        lattice.parts(words.filter(length.between(2, section_chars)))
    )
    final_states = edges_df.select(
        "key", lattice.fold(lattice.unread, col("edges")).alias("state")
    )

    section = floor(col("first") / section_chars)
    parts, last_section = materialize_and_aggregate(
        lattice.parts(words.filter(length > section_chars)), F.max(section)
    )
    if last_section is not None:
        states = parts.select("key").distinct().withColumn("state", lattice.unread)
        next_state = lattice.fold(col("state"), coalesce("edges", array())).alias(
            "state"
        )
        for section_idx in range(last_section + 1):
            joined = states.join(
                lattice.edges(parts.filter(section == section_idx)), "key", "left"
            )
            previous_states = states
            states = store(joined.select("key", next_state))
            drop_materialized(previous_states)
        final_states = final_states.union(states)
    drop_materialized(parts)
    bitmasks = posexplode(let(col("state"), lattice.joints)).alias("part", "value")
    return final_states.select(col("key").alias("word"), bitmasks)


class _Lattice:
    """Lattice construction and Viterbi decoding for one model.

    A path is an array, and better paths compare greater. It holds the score (unigram) or the
    negated merge keys (BPE), followed by the negated backpointer of its last piece. A state holds
    the ``best`` path of each prefix from ``base`` on, and earlier backpointers in ``marks``.
    """

    def __init__(self, spark: SparkSession, model: PieceModel):
        weights, self._shift = model.edge_weights()
        self._longest = pc.max(pc.utf8_length(weights["piece"])).as_py() or 2
        suffixes = sorted(
            (len(p), p[-_ENDING_CHARS:]) for p in weights["piece"].to_pylist()
        )
        max_lens = {
            suffix: length for length, suffix in suffixes if length >= _ENDING_CHARS
        }
        schema = pa.schema({"ending": pa.string(), "reach": pa.int32()})
        tables = (
            weights,
            model.rivals(),
            pa.table([[*max_lens], [*max_lens.values()]], schema=schema),
        )
        self._pieces, self._rivals, self._endings = map(spark.createDataFrame, tables)
        self._unigram = model.is_unigram()
        empty_path = lit([0, 0] if self._unigram else []).cast("array<long>")
        empty_backpointers = array().cast("array<array<long>>")
        self.unread = struct_of(
            base=lit(0), best=array(empty_path), marks=empty_backpointers
        )

    def parts(self, words: DataFrame) -> DataFrame:
        """Split words into ``(key, first, origin, text)`` parts, with context from ``origin`` on.

        Words are partitioned and sorted once. Edges are built, joined and grouped in that order.
        """
        word = col("word")
        part_start = col("first")
        origin = col("origin")
        long_word = when(octet_length(word) > PART_CHARS, word).alias("word")
        part_starts = sequence(lit(0), F.length(word) - 1, lit(PART_CHARS))
        text = substring(word, origin + 1, part_start + PART_CHARS + 2 - origin)
        return (
            spread(words.select(word_key(word).alias("key"), long_word), "key")
            .distinct()
            .sortWithinPartitions("key")
            .withColumn("word", coalesce(word, "key"))
            .withColumn("first", explode(part_starts))
            .withColumn("origin", greatest(part_start - self._longest - 2, lit(0)))
            .select("key", part_start, origin, text.alias("text"))
        )

    def edges(self, parts: DataFrame) -> DataFrame:
        """Return ``(key, edges)`` for the pieces ending in these parts, sorted by end position."""
        start = col("start")
        end = col("end")
        origin = col("origin")
        part_end = least(col("first") + PART_CHARS, origin + F.length("text"))
        ends = sequence(greatest(col("first") + 1, lit(2)), part_end)
        max_len = coalesce("reach", lit(_ENDING_CHARS - 1))
        starts = sequence(greatest(end - max_len, lit(0)), end - 2)
        suffix = substring("text", end - origin - _ENDING_CHARS + 1, _ENDING_CHARS)
        matched = (
            self._divisible_at(end, parts.withColumn("end", explode(ends)))
            .withColumn("ending", suffix)
            .join(broadcast(self._endings), "ending", "left")
            .withColumn("start", explode(starts))
            .withColumn("piece", substring("text", start - origin + 1, end - start))
            .join(broadcast(self._pieces), "piece")
        )
        shifted_start = start * lit(-(2**self._shift)).cast("long")
        edge = struct_of(
            end=end, start=start, moved=shifted_start, weight=col("weight")
        )
        by_word = self._divisible_at(start, matched).groupBy("key")
        return by_word.agg(sort_array(collect_list(edge)).alias("edges"))

    def fold(self, state: Column, edges: Column) -> Column:
        """Relax the given edges and return the updated Viterbi state."""

        def relax_edges(acc: Column, chunk: Column) -> Column:
            def rebase_edge(edge: Column) -> Column:
                return edge.withField("end", edge.end - base).withField(
                    "start", edge.start - base
                )

            base = acc["base"]
            rebased = when(base == 0, chunk).otherwise(transform(chunk, rebase_edge))
            best = aggregate(rebased, acc["best"], self._relax)
            return struct_of(base=base, best=best, marks=acc["marks"])

        def add_chunk(acc: Column, chunk: Column) -> Column:
            return let(self._trimmed(acc), lambda pruned: relax_edges(pruned, chunk))

        chunks = when(size(edges) > CHUNK_SIZE, chunk_array(edges)).otherwise(
            array(edges)
        )
        return aggregate(chunks, state, add_chunk)

    def joints(self, state: Column) -> Column:
        """Backtrack from the end of the word and return a continuation bitmask for each part."""
        length = state["base"] + size(state["best"]) - 1

        def backtrack(backpointers: Column) -> Column:
            def add_bit(acc: Column, pos: Column) -> Column:
                start = when(acc["start"] <= pos, acc["start"]).otherwise(
                    get_piece_start(pos)
                )
                # The next character continues this piece if its own piece starts here or earlier.
                bit = (acc["start"] <= pos).cast("long")
                return struct_of(
                    start=start, bits=shiftleft(acc["bits"], 1).bitwiseOR(bit)
                )

            def get_piece_start(pos: Column) -> Column:
                pointer = -backpointers[pos + 1]
                start = (
                    shiftright(pointer, self._shift)
                    .bitwiseAND(2**PLACE_BITS - 1)
                    .cast("int")
                )
                ends_here = start + pointer.bitwiseAND(2**self._shift - 1) == pos + 1
                return when(ends_here, start).otherwise(pos)

            def add_part(acc: Column, part_start: Column) -> Column:
                positions = sequence(
                    least(part_start + PART_CHARS, length) - 1, part_start
                )
                initial = struct_of(start=acc[0]["start"], bits=lit(0).cast("long"))
                return array_prepend(acc, aggregate(positions, initial, add_bit))

            offsets = reverse(sequence(lit(0), length - 1, lit(PART_CHARS)))
            sentinel = array(struct_of(start=length, bits=lit(0).cast("long")))
            return aggregate(
                offsets,
                sentinel,
                add_part,
                lambda acc: F.slice(acc["bits"], 1, size(acc) - 1),
            )

        all_backpointers = concat(flatten(state["marks"]), _last_marks(state["best"]))
        return when(length > 0, let(all_backpointers, backtrack))

    def _divisible_at(self, pos: Column, df: DataFrame) -> DataFrame:
        """Filter out rows where ``pos`` splits a character pair that is guaranteed to merge."""
        offset = pos - col("origin")
        pair = when(pos > 0, substring("text", offset, 2))
        prev_char = when(pos > 1, substring("text", offset - 1, 1))
        next_char = nullif(substring("text", offset + 2, 1), lit(""))
        joined = df.withColumn("pair", pair).join(
            broadcast(self._rivals), "pair", "left"
        )
        has_conflict = col("before").contains(prev_char) | col("after").contains(
            next_char
        )
        return joined.filter(isnull("before") | has_conflict).select(*df.columns)

    def _relax(self, best: Column, edge: Column) -> Column:
        last_path = element_at(best, -1)
        end = edge["end"]
        candidate = self._extend(coalesce(get(best, edge["start"]), last_path), edge)
        prefix_paths = (
            when(size(best) == end, best)
            .when(size(best) > end, F.slice(best, 1, end))
            .otherwise(concat(best, array_repeat(last_path, end - size(best))))
        )
        return concat(prefix_paths, array(greatest(last_path, candidate)))

    def _extend(self, path: Column, edge: Column) -> Column:
        def offset_key(key: Column) -> Column:
            return edge["moved"] - key

        if self._unigram:
            return array(path[0] + edge["weight"][0], offset_key(edge["weight"][1]))
        return sort_array(
            concat(path, transform(edge["weight"], offset_key)), asc=False
        )

    def _trimmed(self, state: Column) -> Column:
        """Prune paths that no edge can extend, and merges common to all remaining paths."""
        best = state["best"]
        num_expired = size(best) - self._longest - 1

        def drop_shared_merges(paths: Column) -> Column:
            def prune_path(path: Column, shared: Column) -> Column:
                return array_union(array_except(path, shared), F.slice(path, -1, 1))

            return let(
                aggregate(paths, paths[0], array_intersect),
                lambda shared: transform(paths, lambda path: prune_path(path, shared)),
            )

        active_paths = F.slice(best, num_expired + 1, self._longest + 1)
        pruned = struct_of(
            base=state["base"] + num_expired,
            best=(
                active_paths if self._unigram else let(active_paths, drop_shared_merges)
            ),
            marks=array_append(
                state["marks"], _last_marks(F.slice(best, 1, num_expired))
            ),
        )
        return when(num_expired > 0, pruned).otherwise(state)


def _last_marks(paths: Column) -> Column:
    return transform(paths, lambda path: try_element_at(path, lit(-1)))
